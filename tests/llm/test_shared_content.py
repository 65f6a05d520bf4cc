"""Token alignment, benchmark decontamination and the conversation tree against
plain versions of their definitions, on made-up rows."""
import os
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import pytest

from botwatch.llm import alignment, decontamination, prefix_trie

TEXTS = "doc_id long, text string, links string, id long"


def made_up_texts():
    """Words of several scripts, odd spaces, characters that a tokenizer changes, and one long text."""
    rng = random.Random(8)
    words = ["Thtion", "ciónñas", "über-all,", "don't", "12345", "x\ny", "the", "the", "of.", "日本語", "🙂", "<|endoftext|>", "\ttab", "end\n"]
    rows = [" ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(40)]
    rows += [rows[3]] * 3 + [None, "", " ", "a  b", " a", "a ", "a \n \n b", "a ▁ b", "a  b", "<0x0A> \x00", "x" * 3000, " ".join(rng.choices(words, k=9000))]
    return [(i, t, "mine", 7) for i, t in enumerate(rows)]


def plain_alignment(rows):
    """Every row's result by the vocabulary as it is published, and all overlaps by comparing ranges."""
    import sentencepiece
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    a_side = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}
    links, out = {}, {}
    for i, text, *_ in rows:
        a = a_side.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        sides = [[(x, bytes(map(byte_of.__getitem__, a_side.id_to_token(x)))) for x in a],
                 [(x, bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode()) for x, p in zip(b, map(b_side.id_to_piece, b))]]
        if not text or any(b"".join(t for _, t in side) != f" {text}".encode() for side in sides):
            sides = [[], []]
        ranges = []
        for side in sides:
            end, placed = 0, []
            for x, token in side:
                placed.append((x, end, end := end + len(token)))
            ranges.append(placed)
        near = defaultdict(list)  # B tokens by each byte they cover
        for k, (_, start, end) in enumerate(ranges[1]):
            for at in range(start, end):
                near[at].append(k)
        links[i] = [(x, ranges[1][k][0]) for x, start, end in ranges[0] for k in sorted({k for at in range(start, end) for k in near[at]})]
        cuts = sorted({e for *_, e in ranges[0]} & {e for *_, e in ranges[1]})
        group = lambda side, low, high: ",".join(str(x) for x, _, e in side if low < e <= high)
        groups = [f"{group(ranges[0], low, high)}|{group(ranges[1], low, high)}" for low, high in zip([0, *cuts], cuts)] if len(cuts) < 3000 else None
        out[i] = [len(sides[0]), len(sides[1]), len(cuts), len(links[i]), ";".join(groups) if groups is not None else None]
    counts = Counter(x for of_doc in links.values() for x in of_doc)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return {i: (*x[:4], sum(counts[p] == best[p[1]] for p in links[i]), sum(counts[p] for p in links[i]), x[4]) for i, x in out.items()}


@pytest.mark.parametrize("pairs_at_once", [alignment.PAIRS_AT_ONCE, 50])
def test_alignment_equals_plain_overlaps(spark, monkeypatch, pairs_at_once):
    monkeypatch.setattr(alignment, "PAIRS_AT_ONCE", pairs_at_once)
    folder, rows = os.environ["TOKENIZER_DIR"], made_up_texts()
    docs = spark.createDataFrame(rows, TEXTS).repartition(3)
    aligned = alignment.aligned_tokens(docs, f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model")
    got = alignment.scored_alignments(alignment.materialize(aligned, "test")).collect()
    want = plain_alignment(rows)
    assert len(got) == len(rows)
    for r in got:
        *numbers, groups = want[r["doc_id"]]
        assert [r[c] for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")] == numbers, r["doc_id"]
        assert groups is None or r["groups"] == groups
    assert sum(w[0] == 0 for w in want.values()) == 3  # null, empty, and the character that becomes a space


def test_alignment_query_writes_digests(spark, tmp_path):
    rows = made_up_texts()[:45]
    spark.createDataFrame(rows, TEXTS).write.parquet(f"{tmp_path}/documents.parquet")
    want = plain_alignment(rows)
    got = {r["doc_id"]: r for r in alignment.aligned_documents(spark, str(tmp_path)).collect()}
    assert {i: r["groups_sha256"] for i, r in got.items()} == {i: sha256(w[-1].encode()).hexdigest() if w[0] else "" for i, w in want.items()}
    spark.createDataFrame([], TEXTS).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert alignment.aligned_documents(spark, f"{tmp_path}/none").count() == 0


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def made_up_exam():
    """Questions, two of them short or alike, and texts with none, one, several or cut ones."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["Ñandú", "it's"]
    text = lambda n: ", ".join(rng.choices(words, k=n))
    items = [(i, text(rng.randint(10, 25))) for i in range(12)] + [(100, "Short one!"), (7, "w1 w2 w3"), (101, None), (102, "..."), (None, text(12))]
    items += [(103, items[0][1]), (9, items[1][1])]
    rows = [text(rng.randint(1, 60)) for _ in range(30)]
    rows += [f"{text(5)} {items[k][1].upper()}\n{text(4)}" for k in (0, 1, 2, 16)] + [items[3][1] + ". " + items[3][1], " ".join(items[4][1].split()[:9]), "a SHORT  one here"]
    rows += [items[5][1]] * 3 + [None, "", "?!", "..." + items[6][1] + "...", text(6000) + items[8][1]]
    return items, [(i, t, "mine", 7) for i, t in enumerate(rows)]


def plain_contamination(items, text, window=10):
    """Number of words, places hit, and items, by comparing every place with every window."""
    words, hit, found = plain_words(text), set(), set()
    for item, question in items:
        of_item = plain_words(question)
        size = min(window, len(of_item))
        known = {tuple(of_item[i:i + size]) for i in range(len(of_item) - size + 1)} if of_item else set()
        for at in range(len(words)):
            if tuple(words[at:at + size]) in known and at + size <= len(words):
                hit.update(range(at, at + size))
                found.update([str(item)] if item is not None else [])
    return len(words), hit, sorted(found)


@pytest.mark.parametrize("windows_at_once", [decontamination.WINDOWS_AT_ONCE, 40])
def test_contamination_equals_plain_search(spark, monkeypatch, windows_at_once):
    monkeypatch.setattr(decontamination, "WINDOWS_AT_ONCE", windows_at_once)
    items, rows = made_up_exam()
    docs, exam = spark.createDataFrame(rows, TEXTS).repartition(3), spark.createDataFrame(items, "item_id long, text string")
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in decontamination.contamination(docs.union(docs), exam).collect()}
    plain = {i: plain_contamination(items, t) for i, t, *_ in rows}
    assert got == {i: (n, len(hit), found) for i, (n, hit, found) in plain.items()}
    assert sum(bool(hit) for _, hit, _ in plain.values()) >= 9
    kept = decontamination.without_benchmark(docs, exam)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(i for i, (_, hit, _) in plain.items() if not hit)
    cut = {r["doc_id"]: r["text"] for r in decontamination.without_benchmark(docs, exam, whole_documents=False).collect()}
    for i, text, *_ in rows:
        _, hit, _ = plain[i]
        assert cut[i] == text if not hit else plain_words(cut[i]) == [w for k, w in enumerate(plain_words(text)) if k not in hit]


def test_contamination_query_and_empty_tables(spark, tmp_path):
    items, rows = made_up_exam()
    exam = spark.createDataFrame(items, "item_id long, text string")
    spark.createDataFrame(rows, TEXTS).write.parquet(f"{tmp_path}/documents.parquet")
    exam.write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {tuple(r) for r in decontamination.checked_documents(spark, str(tmp_path)).collect()}
    plain = [(i, *plain_contamination(items, t)) for i, t, *_ in rows]
    assert got == {(i, n, len(hit), len(found), sha256(",".join(found).encode()).hexdigest(), bool(hit)) for i, n, hit, found in plain}
    docs, none = spark.createDataFrame(rows, TEXTS), spark.createDataFrame([], TEXTS)
    assert decontamination.contamination(none, exam).count() == 0
    assert {r["n_hit"] for r in decontamination.contamination(docs, exam.limit(0)).collect()} == {0}


def made_up_talks():
    """Conversations of 0 to 9 turns from few texts, many alike, with odd rows and one long one."""
    rng = random.Random(5)
    texts, rows = ["hello there", "", None, "how are you", "fine thanks a lot"], []
    for conv in [*range(0, 90), *range(101, 119), 240]:
        rows += [(conv, t if t % 5 else None, rng.choice(["user", "assistant", None]), rng.choice(texts), 7) for t in range(rng.randint(1, 4))]
    rows += [(300, t, "user", f"turn {t % 3}", 7) for t in range(1300)] + [(301, t, "user", f"turn {t % 3}", 7) for t in range(1299)]
    rows += rows[:9] + [(None, 1, "user", "nobody", 7)]
    rng.shuffle(rows)
    return rows


def plain_tree(rows):
    """All nodes from the whole rebuilt conversations."""
    digest = lambda role, text: sha256(f"{len(role)} {role}{text}".encode()).digest()
    talks = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            talks[conv].append((turn is not None, turn or 0, digest(role or "", text or ""), role or "", text or ""))
    own = {c: [x[3:] for x in sorted(t)] for c, t in talks.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(own):
        h = crc32(str(c).encode()) % 4
        turns, path = own.get(c - c % 20, [])[:h] + own[c][h:], 0
        members[0, 0].append(c)
        for depth, turn in enumerate(turns, 1):
            path = hash((path, turn))
            members[depth, path].append(c)
        ends[len(turns), path].append(c)
        talks[c] = turns
    below = defaultdict(lambda: [0, 0, 0])  # children, leaves, saved words
    parent = {}
    for (depth, path), convs in members.items():
        c, up, chain = convs[0], 0, [(0, 0)]
        for d, turn in enumerate(talks[c][:depth], 1):
            up = hash((up, turn))
            chain.append((d, up))
        leaf = len(ends[depth, path]) == len(convs)
        saved = (len(convs) - 1) * len(talks[c][depth - 1][1].split()) if depth else 0
        for node in chain:
            below[node][1] += leaf
            below[node][2] += saved
        if depth:
            below[chain[-2]][0] += 1
            parent[depth, path] = members[chain[-2]][0]
    return {(convs[0], node[0], parent.get(node), len(convs), *below[node], sha256(",".join(map(str, ends[node])).encode()).hexdigest())
            for node, convs in members.items()}


@pytest.mark.parametrize("partitions", [1, 7])
def test_conversation_tree_equals_rebuilt_texts(spark, tmp_path, partitions):
    """With several partitions the long conversations lie in more than one of them."""
    rows = made_up_talks()
    schema = "conv_id long, turn long, role string, text string, depth int"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/conversations.parquet")
    keep = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        got = prefix_trie.conversation_tree(spark, str(tmp_path)).collect()
    finally:
        for k, v in keep.items():
            spark.conf.set(k, v)
    want = plain_tree(rows)
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert prefix_trie.prefix_trie(*[(t := spark.createDataFrame([], schema)), prefix_trie.shared_heads(t)]).count() == 0
