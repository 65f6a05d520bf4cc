"""Allow or block web addresses by rules and by a character language model.

Rules name a host, with all its subdomains, and the start of a path. Addresses
that no rule decides are judged by how they are spelt: two Markov models of
characters, one of accepted and one of rejected addresses, give each character
its likelihood after the five before it, smoothed towards shorter contexts. The
mean log ratio per character is compared with a threshold that is calibrated on
accepted addresses left out of the counts. The counts of all character runs are
exact and stay in Spark tables, since they grow with the addresses. Hosts are
dealt into two halves and judged with the accepted addresses of the other half, so
that a host that no word marks does not speak for itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botwatch.llm.words import text_bytes
from botwatch.session import materialize
from botwatch.sources.tables import read_table

ORDER = 6
SMOOTHING = 4.0
EXAMPLES = ("accepted_0", "accepted_1", "rejected")
#: Bits of a run's key below its length.
TEXT_BITS = 8 * ORDER
#: So many of the most frequent runs are scored where the addresses are read, so that no task of the join gets one run of every address.
FREQUENT = 4096

#: Host and path start of each rule, and its verdict.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

#: Words that mark a host as an example of what to reject: common in addresses of
#: advertising, gambling, adult, drug, loan, counterfeit, piracy and fraud sites.
REJECTED_WORDS = (
    "ads?|adserver|advert|adverts|banners?|clicks?|popups?|popunder|sponsored|tracker|tracking"
    "|baccarat|bets?|betting|bingo|blackjack|casinos?|gambling|jackpot|lottery|lotto|poker|roulette|slots?|sportsbook|wager"
    "|adult|cams?|erotic|escorts?|fetish|hentai|milf|nude|nudes|porn|porno|sex|sexy|webcams?|xxx"
    "|cialis|diet|drugs|levitra|meds|pharma|pharmacy|pills?|steroids|tramadol|valium|viagra|xanax"
    "|cash|credit|debt|forex|loans?|mortgage|payday|refinance"
    "|counterfeit|fake|knockoff|replicas?|cracked|cracks?|keygen|serials|torrents?|warez"
    "|giveaway|malware|phishing|prizes?|scam|spam|spyware")


def host(url: str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowered; empty without one."""
    found = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: str) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def deciding_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits the columns host and path, or null."""
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, start = rule.partition("/")
        inside = (F.col("host") == name) | F.endswith("host", F.lit("." + name))
        fits = F.when(inside & F.startswith("path", F.lit(slash + start)), rule).otherwise(fits)
    return fits


def _runs(urls: list[bytes]) -> tuple[np.ndarray, list[np.ndarray]]:
    """For every character and the end of each address: its address, and the keys of the runs of 1 to 6 characters that end there.

    A key holds the run's length and its bytes, so different runs have different keys.
    """
    text = np.frombuffer(b"".join(b"\x02" * (ORDER - 1) + u + b"\x03" for u in urls), np.uint8).astype(np.int64)
    sizes = np.fromiter((len(u) + ORDER for u in urls), np.int64, len(urls))
    place = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    ends = place >= ORDER - 1
    code, keys = np.zeros(len(text), np.int64), []
    for n in range(1, ORDER + 1):
        code[n - 1:] |= text[: len(text) - n + 1] << (8 * (n - 1))
        keys.append(code[ends] | (n << TEXT_BITS))
    return np.repeat(np.arange(len(urls)), sizes)[ends], keys


def run_counts(labelled: DataFrame) -> DataFrame:
    """(run, n, accepted_0, accepted_1, rejected) of every run of up to six characters in ``labelled`` (url, half, rejected).

    ``n`` counts all addresses, the others those where rejected is false, by half,
    or true; where it is null, an address is no example.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            url, keys = _runs(text_bytes(batch["url"]))
            label = batch["example"].to_numpy()[url]
            for key in keys:
                runs, at = np.unique(key, return_inverse=True)
                n = np.bincount(at * 4 + label, minlength=4 * len(runs)).reshape(-1, 4)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (runs, n.sum(1), *n.T[:3])], names=["run", "n", *EXAMPLES])

    example = F.when(F.col("rejected"), 2).when(~F.col("rejected"), F.col("half")).otherwise(3).cast("int")
    counts = labelled.select("url", example.alias("example")).mapInArrow(run, f"run long, n long, {' long, '.join(EXAMPLES)} long")
    return counts.groupBy("run").agg(*(F.sum(c).alias(c) for c in ("n", *EXAMPLES)))


def run_scores(counts: DataFrame) -> DataFrame:
    """(run, n, score_0, score_1) of every run of six characters: the log likelihood ratio of its last one, rejected over accepted.

    The score of each half uses the accepted addresses of the other.
    """
    length = F.shiftright("run", TEXT_BITS)
    before = F.shiftright(F.col("run").bitwiseAND((1 << TEXT_BITS) - 1), 8).bitwiseOR(F.shiftleft(length - 1, TEXT_BITS))
    same_start = Window.partitionBy("before")  # at most 256 runs
    counts = materialize(counts.withColumn("before", before).select(
        "run", "n", length.alias("length"), *EXAMPLES,
        *(F.sum(c).over(same_start).alias(f"{c}_before") for c in EXAMPLES)), "url-runs")
    likely = None
    for n in range(1, ORDER + 1):
        longer = counts.where(F.col("length") == n)
        if likely is None:
            longer = longer.withColumns({f"p_{c}": F.lit(1 / 256) for c in EXAMPLES})
        else:
            end = F.col("run").bitwiseAND((1 << 8 * (n - 1)) - 1).bitwiseOR(F.lit((n - 1) << TEXT_BITS))
            longer = longer.withColumn("end", end).join(likely, "end")
        p = {c: (F.col(c) + SMOOTHING * F.col(f"p_{c}")) / (F.col(f"{c}_before") + SMOOTHING) for c in EXAMPLES}
        if n < ORDER:
            likely = longer.select(F.col("run").alias("end"), *(v.alias(f"p_{c}") for c, v in p.items()))
    return longer.select("run", "n", *((F.log(p["rejected"]) - F.log(p[f"accepted_{1 - h}"])).alias(f"score_{h}") for h in (0, 1)))


def with_ratio(df: DataFrame, scores: DataFrame) -> DataFrame:
    """``df`` (with url and half) and the column ``ratio``, the mean score of its runs; null for a null url.

    ``scores`` has every run of every address.
    """
    top = scores.orderBy(F.desc("n"), "run").limit(FREQUENT).drop("n").toArrow().sort_by("run")
    sent = df.sparkSession.sparkContext.broadcast((top["run"].to_numpy(), np.stack([top["score_0"].to_numpy(), top["score_1"].to_numpy()])))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, score = sent.value
        for batch in batches:
            url, keys = _runs(text_bytes(batch["url"]))
            at = np.searchsorted(frequent, keys[-1])
            known = at < len(frequent)
            known[known] = frequent[at[known]] == keys[-1][known]
            total = np.bincount(url[known], score[batch["half"].to_numpy()[url[known]], at[known]], minlength=len(batch)).astype(float)
            others = np.r_[0, np.cumsum(np.bincount(url[~known], minlength=len(batch)))].astype(np.int32)
            columns = [total, np.bincount(url, minlength=len(batch))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, columns), pa.ListArray.from_arrays(others, keys[-1][~known])],
                                             names=[*batch.schema.names, "total", "characters", "others"])

    new = {"total": F.lit(None).cast("double"), "characters": F.lit(None).cast("long"), "others": F.lit(None).cast("array<long>")}
    read = materialize(df.mapInArrow(run, df.withColumns(new).schema).withColumn("row", F.monotonically_increasing_id()), "url-others")
    rest = read.where("url is not null").select("row", "half", F.explode("others").alias("run")).join(scores.drop("n"), "run")
    rest = rest.groupBy("row").agg(F.sum(F.when(F.col("half") == 0, F.col("score_0")).otherwise(F.col("score_1"))).alias("rest"))
    ratio = F.round((F.col("total") + F.coalesce("rest", F.lit(0.0))) / F.col("characters"), 12)
    return read.join(rest, "row", "left").select(*df.columns, F.when(F.col("url").isNotNull(), ratio).alias("ratio"))


def filter_urls(pages: DataFrame, rules: dict[str, str], rejected_words: str, allowed_share: float = 0.999) -> DataFrame:
    """(page_id, url, host, path, rule, verdict, ratio) of every row of ``pages``.

    Hosts with one of ``rejected_words`` (alternatives of a pattern) serve as the
    rejected examples, those without any of them as accepted ones. A host that has
    one only inside a longer word is no example, and one that is spelt more like the
    rejected ones does not count for the threshold. Of the accepted addresses
    left out of the counts, ``allowed_share`` stay below the threshold, which is
    never below an even ratio. A null address, or one without a host, fits no rule;
    the former is allowed, the latter judged by its spelling.
    """
    parts = pages.select("page_id", "url", host("url").alias("host"), path("url").alias("path"))
    # Spelling is compared in the form that most addresses have.
    with_scheme = F.when(F.contains("given", F.lit("://")), F.col("given")).otherwise(F.concat(F.lit("http://"), "given"))
    parts = parts.withColumnRenamed("url", "given").withColumn("url", with_scheme)
    parts = parts.withColumn("half", (F.crc32("host") % 2).cast("int"))
    word = F.col("host").rlike(rf"(^|[.\-])({rejected_words})([.\-]|$)")
    clear = (F.col("host") != "") & (word | ~F.col("host").rlike(rejected_words))
    calibrates = F.crc32("url") % 5 == 0
    example = F.when(clear & ~calibrates, word)
    scores = materialize(run_scores(run_counts(parts.where("url is not null").select("url", "half", example.alias("rejected")))), "url-scores")
    judged = materialize(with_ratio(parts, scores), "url-ratios")
    ratios = judged.where(clear & calibrates & ~word).groupBy("host", F.round("ratio", 3).alias("ratio")).agg(F.count("*").alias("n"))
    accepted = ratios.groupBy("host").agg(F.sum(F.col("ratio") * F.col("n")).alias("sum")).where("sum <= 0")
    ratios = ratios.join(accepted, "host").groupBy("ratio").agg(F.sum("n").alias("n"))
    threshold = max(0.0, ratios.agg(F.percentile("ratio", allowed_share, F.col("n"))).first()[0] or 0.0)
    judged = judged.drop("half", "url").withColumnRenamed("given", "url").withColumn("rule", deciding_rule(rules))
    verdict = F.lit(None).cast("string")
    for rule, says in rules.items():
        verdict = F.when(F.col("rule") == rule, says).otherwise(verdict)
    spelt = F.when(F.col("ratio") > threshold, "block").otherwise("allow")
    return judged.withColumn("verdict", F.coalesce(verdict, spelt))


def judged_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict on the address of every page."""
    return filter_urls(read_table(spark, base_dir, "pages"), RULES, REJECTED_WORDS).select(
        "page_id", "host", "path", "rule", "verdict", "ratio")
