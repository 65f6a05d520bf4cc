"""Operators of botwatch.llm against plain versions of their definitions, on made-up rows."""
import os
import random
from collections import Counter


import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from botwatch.llm import html_text, mixing, packing, repeats, sharding, simhash, toxicity, urls, voronoi, vptree

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, starts int"


def made_up_rows():
    """Random words with exact and near copies, shared passages, nulls, empty and one long text."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    passage = text(35)
    rows = [text(rng.randint(1, 120)) for _ in range(60)]
    rows += [rows[3]] * 5 + [rows[4] + " tail", text(30) + " " + passage + "\n" + text(9), passage, passage + " " + passage]
    rows += ["a b c d e " * 12, None, "", " \t\n", "x" * 5000, text(9000), "idiot " + text(40)]
    return [(i, t, "en", None if i % 9 == 0 else f"s{i % 4}", len(t or ""), "mine", 7) for i, t in enumerate(rows)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicate_groups_equal_all_pairs(docs, none):
    rows = made_up_rows()
    codes = []
    for _, text, *_ in rows:
        w = (text or "").encode().lower().split()
        h = [xxhash.xxh64_intdigest(b" ".join(w[i:i + 4]), 42) for i in range(max(1, len(w) - 3))] if w else []
        codes.append(sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h)))
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(group[j] for j in range(len(rows)) if (codes[i] ^ codes[j]).bit_count() <= 4) for i in range(len(rows))]
    got = {r["doc_id"]: (r["code"] % 2**64, r["component_id"]) for r in simhash.near_duplicate_groups(docs).collect()}
    assert got == {i: (codes[i], group[i]) for i in range(len(rows))}
    assert simhash.near_duplicate_groups(none).count() == 0


def test_repeated_rows_leave_one_document(docs):
    twice = docs.union(docs)
    left = simhash.one_of_each_group(twice)
    assert left.columns == docs.columns
    assert sorted(r[0] for r in left.select("doc_id").collect()) == sorted(
        r[0] for r in simhash.near_duplicate_groups(docs).select("component_id").distinct().collect())


def test_repeats_equal_window_by_window_search(docs, none):
    seen, want = set(), {}
    for i, text, *_ in made_up_rows():
        w = (text or "").encode().split()
        covered = set()
        for a in range(len(w) - 19):
            if tuple(w[a:a + 20]) in seen:
                covered.update(range(a, a + 20))
            seen.add(tuple(w[a:a + 20]))
        want[i] = (len(w), len(covered), b" ".join(x for j, x in enumerate(w) if j not in covered).decode())
    got = repeats.without_repeats(docs)
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in got.collect()} == want
    assert repeats.without_repeats(none).count() == 0


def test_packing_keeps_every_token_once(docs, none):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    odd = ["It's 3.5, ok... Éa\u0301. J\u030c, (end).", "<|endoftext|>. <|ENDOFTEXT|>, ok"]
    rows = made_up_rows() + [(900 + i, t, None, None, None, None, None) for i, t in enumerate(odd)]
    pieces = packing.packed_pieces(docs.sparkSession.createDataFrame(rows, SCHEMA), path, window=64).collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p["doc_id"], {})[p["start"]] = bytes(p["ids"])
        by_sequence.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for i, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert b"".join(x for _, x in sorted(by_doc[i].items())) == np.array(ids, "<u4").tobytes()
    for k, spans in by_sequence.items():
        ends = np.cumsum([n for _, n in sorted(spans)])
        assert [o for o, _ in sorted(spans)] == [0, *ends[:-1]] and (ends[-1] == 64 or k == max(by_sequence))
    assert packing.packed_pieces(none, path).count() == 0


def test_sharding_is_a_permutation(docs, none):
    for frame, n in ((docs, docs.count()), (docs.where("doc_id = 3"), 1), (none, 0)):
        rows = sharding.shard_rows(frame.select("doc_id", "text"), ["doc_id"], shards=7).collect()
        assert sorted(r["slot"] * 7 + r["shard"] for r in rows) == list(range(n))


def test_mix_meets_targets(docs, none):
    got = mixing.sampled_copies(docs.select("doc_id", "source", mixing.word_count().alias("size"))).toPandas()
    sizes = {i: len((t or "").encode().split()) for i, t, *_ in made_up_rows()}
    assert dict(zip(got["doc_id"], got["size"])) == sizes
    assert got["copies"].between(0, 2).all()
    per = got.groupby("source", dropna=False).agg(size=("source_size", "first"), target=("target", "first")).sort_index(na_position="last")
    weights, capped = [3, 1, 2, 3, 1], {}
    while True:  # share, cut what is above twice the source, and share again
        free = [i for i in range(len(per)) if i not in capped]
        level = (1.5 * per["size"].sum() - sum(capped.values())) / sum(weights[i] for i in free)
        above = [i for i in free if level * weights[i] > 2 * per["size"].iloc[i]]
        if not above:
            break
        capped |= {i: 2.0 * per["size"].iloc[i] for i in above}
    assert np.allclose(per["target"], [capped.get(i, level * weights[i]) for i in range(len(per))])
    assert mixing.mixed_rows(none).count() == 0


def test_toxicity_learns_words(spark, docs, none):
    rng = random.Random(1)
    made = [" ".join(rng.choices("the of and to in is it on by".split(), k=30) + ["awful"] * (i % 4 == 0)) for i in range(600)]
    labelled = spark.createDataFrame([(t, int(i % 4 == 0)) for i, t in enumerate(made[:400])], "text string, label int")
    weights = toxicity.train(labelled)
    scored = toxicity.score(spark.createDataFrame([(i, t) for i, t in enumerate(made[400:])], "doc_id long, text string"), weights)
    assert all((r["score"] >= 0.5) == (r["doc_id"] % 4 == 0) for r in scored.collect())
    assert toxicity.score(docs, toxicity.train(labelled.limit(0))).where("score = 0.5").count() == docs.count()


def test_url_parts_rules_and_spelling(spark):
    rows = [("http://A.Example.NET/en/x?q#f", "a.example.net", "/en/x", "allow"), ("no scheme", "", "", "allow"), (None, "", "", "allow"),
            ("x://net", "net", "", None), ("x://b.net/", "b.net", "/", "block"), ("x://a.example.com/de/", "a.example.com", "/de/", "block")]
    clean = [(f"http://site{i}.example.com/page/{i}", None, None, "allow") for i in range(300)]
    bad = [(f"http://casino-win{i}.example.com/page/{i}", None, None, "block") for i in range(100)]
    rows += clean + bad
    pages = spark.createDataFrame([(i, r[0]) for i, r in enumerate(rows)], "page_id long, url string")
    got = {r["page_id"]: r for r in urls.filter_urls(pages, urls.RULES, urls.REJECTED_WORDS).collect()}
    for i, (_, host, path, verdict) in enumerate(rows):
        assert host is None or (got[i]["host"], got[i]["path"]) == (host, path)
        assert verdict is None or got[i]["verdict"] == verdict
    assert urls.filter_urls(pages.limit(0), urls.RULES, urls.REJECTED_WORDS).count() == 0


def test_url_ratios_use_exact_counts_of_all_runs(spark, monkeypatch):
    rng = random.Random(8)
    rows = [("".join(rng.choices("abcdefghij/.-é", k=rng.randint(0, 60))), rng.choice([True, False, None]), rng.randint(0, 1)) for _ in range(300)]
    rows += [rows[0]] * 40
    counts = {0: Counter(), 1: Counter(), 2: Counter()}
    ends = lambda url: [(b"\2" * 5 + url.encode() + b"\3")[i:i + 6] for i in range(len(url.encode()) + 1)]
    for url, rejected, half in rows:
        if rejected is not None:
            for run in ends(url):
                counts[2 if rejected else half].update((k, run[-k:][:m]) for k in range(1, 7) for m in (k - 1, k))

    def likelihood(run, seen):
        p = 1 / 256
        for k in range(1, 7):
            p = (seen[k, run[-k:]] + 4 * p) / (seen[k, run[-k:-1]] + 4)
        return p

    table = spark.createDataFrame(rows, "url string, rejected boolean, half int").repartition(3)
    scores = urls.run_scores(urls.run_counts(table)).cache()
    for frequent in (5, 4096):
        monkeypatch.setattr(urls, "FREQUENT", frequent)
        got = urls.with_ratio(table, scores).collect()
        assert len(got) == len(rows)
        for r in got:
            ratios = [np.log(likelihood(run, counts[2]) / likelihood(run, counts[1 - r["half"]])) for run in ends(r["url"])]
            assert abs(r["ratio"] - np.mean(ratios)) < 1e-9


def test_host_without_a_listed_word_does_not_speak_for_itself(spark):
    words = "garden river mountain forest window kitchen music travel school history science market".split()
    good = [f"http://{a}{dash}{b}.example.com/page/{i}" for a in words for b in words for dash in ("", "-") for i in range(5)]
    bad = [f"http://{a}-{b}.example.com/page/{i}" for a in ("free", "best", "cheap") for b in ("casino", "pills") for i in range(40)]
    unlisted = [f"http://free-zorbs.example.com/page/{i}" for i in range(40)]
    pages = spark.createDataFrame(list(enumerate(good + bad + unlisted)), "page_id long, url string")
    blocked = {r["url"] for r in urls.filter_urls(pages, {}, urls.REJECTED_WORDS).where("verdict = 'block'").collect()}
    assert blocked == {*bad, *unlisted}


def test_main_text_of_pages():
    prose = "A long enough sentence of plain prose, with commas and words. " * 3
    page = (f"<html><body><nav><a href=x>Home</a></nav><header>Site</header><article><h1>T &amp; U</h1><p>{prose}<p>a<b>b</b>c<br>d"
            f"<script>'</p>'</script></article><div class='comments'><p>{prose}</p></div><footer>F</footer></body></html>")
    assert html_text.main_text(page) == " ".join(f"T & U {prose} abc d".split())
    assert html_text.main_text("") == "" and html_text.main_text("just text") == "just text"


def test_main_text_of_articles_in_several_parts():
    p = "<p>" + "Plain prose with commas, and words. " * 6 + "</p>"
    links = "<div>" + "<a href=x>More to read</a> " * 9 + "</div>"
    text = lambda html: " ".join(html.replace("<p>", " ").replace("</p>", " ").split())
    for first, second in ((5, 3), (5, 1), (1, 5)):
        page = f"<body>{links}<h1>Title</h1><div>{p * first}</div><p>So.</p>{links}<div>{p * second}</div>{links}</body>"
        assert html_text.main_text(page) == text(f"Title {p * first} So. {p * second}")
    assert html_text.main_text(f"<h1>Title</h1>{text(p)}<b>bold</b>.<div>{p * 5}</div>{links}") == text(f"Title {text(p)}bold. {p * 5}")


def test_main_text_inside_elements_that_look_like_surroundings():
    prose = "Plain prose with commas, and words. " * 6
    aside = "<div class='sidebar'><p>Aside.</p></div>"
    for start, end in (("<div class='content no-sidebar'>", "</div>"), ("<article class='post has-comments'>", "</article>"),
                       ("<form action=x><div>", "</div></form>"), ("<div class='sidebar'><article>", "</article></div>"),
                       ("<form><article>", f"</article><div id=comments><p>{prose * 3}</p></div></form>"), ("<div class='promo'>", "</div>")):
        page = f"<body><nav><a href=x>Home</a></nav>{start}<p>{prose}</p><p>{prose}</p>{aside}{end}<footer>F</footer></body>"
        assert html_text.main_text(page) == (prose * 2).strip(), start


def test_vector_searches_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    x = np.round(rng.normal(size=(700, 8)), 2)
    x[5:40] = x[50]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(700, None), (750, [float("nan")] * 8), (800, [None] * 8), (850, [0.0] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = vptree.nearest(table, F.col("vec_id") % 50 == 0, 5, factor=1.0).toPandas()
    whole = table.where("vec_id < 700").select("vec_id", F.transform("embedding", lambda v: F.floor(v * 1024)).alias("vector"))
    high = voronoi.highest_products(whole, F.col("vec_id") % 50 == 0, 10).toPandas()
    for got, data, k in ((near, unit, 5), (high, np.floor(x * 1024), 10)):
        found = got.sort_values(["query_id", "rank"]).groupby("query_id")["vec_id"].apply(list)
        assert len(found) == 14
        for q, ids in found.items():
            scores = np.round(data @ data[q], 12)
            order = np.lexsort((np.arange(700), -scores))
            assert ids == order[order != q][:k].tolist()


def test_highest_products_of_large_numbers(spark):
    x = np.random.default_rng(5).integers(-400_000_000, 400_000_000, (300, 6))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, vector array<long>")
    got = voronoi.highest_products(table, F.col("vec_id") == 7, 10).orderBy("rank").toPandas()["vec_id"].tolist()
    order = np.lexsort((np.arange(300), -(x @ x[7])))
    assert got == order[order != 7][:10].tolist()


def test_repeated_rows_hide_no_highest_products(spark):
    angle = np.arange(70) * 2 * np.pi / 70
    x = np.round(1000 * np.column_stack([np.cos(angle), np.sin(angle)])).astype(int)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] * 12, "vec_id long, vector array<long>")
    q = table.orderBy(F.xxhash64("vec_id", F.lit(3))).first()["vec_id"]  # a pivot, so its copies lie at no distance
    got = voronoi.highest_products(table, F.col("vec_id") == q, 10).orderBy("rank").toPandas()["vec_id"].tolist()
    order = np.lexsort((np.arange(70), -(x @ x[q])))
    assert got == order[order != q][:10].tolist()


def test_pipeline_stages_keep_columns(spark, docs, none, tmp_path):
    spark.createDataFrame([(i, int(i % 7 == 0)) for i in range(70)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for frame in (docs, none):
        for name, stage in corpus_pipeline.STAGES:
            got = stage(spark, frame, str(tmp_path))
            assert name == "packing" or got.columns == frame.columns
            got.count()


@pytest.mark.parametrize("shared", [1, 2, 3])
@pytest.mark.parametrize("shard_codes", [8192, 5])
def test_shards_lose_no_link(spark, monkeypatch, shared, shard_codes):
    """Chains of made-up codes a few bits apart, many of them in one shard."""
    from botwatch.llm.components import connected_components
    monkeypatch.setattr(simhash, "SHARD_CODES", shard_codes)
    monkeypatch.setattr(simhash, "shared_blocks", lambda n_codes, max_bits: shared)
    rng, codes = random.Random(shared), []
    for k in range(12):
        code = rng.getrandbits(64) if k % 3 else rng.getrandbits(20)
        for _ in range(15):
            codes.append(code)
            for bit in rng.sample(range(64), rng.choice([1, 3, 4, 4, 5])):
                code ^= 1 << bit
    codes = sorted(set(codes))
    group = {c: c for c in codes}
    for _ in codes:
        moved = {c: min(group[o] for o in codes if (c ^ o).bit_count() <= 4) for c in codes}
        if moved == group:
            break
        group = moved
    table = spark.createDataFrame([(c - (c >> 63 << 64),) for c in codes], "code long")
    found = {r["node"] % 2**64: r["component"] for r in connected_components(simhash.code_links(table, 4)).collect()}
    together = lambda label: {frozenset(c for c in codes if label(c) == x) for x in map(label, codes)}
    assert together(lambda c: found.get(c, c - (c >> 63 << 64))) == together(group.get)
