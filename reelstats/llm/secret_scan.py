"""Secrets found with a ledger of scanned content.

Every text is addressed by its SHA-256.  A ledger table remembers which rules,
in which version, have seen which content and what they found.  A run scans
only content and rule versions that the ledger lacks, each content once
however many rows carry it, and then joins findings back to all rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import words
from reelstats.llm.common import map_batches, read, saved
from reelstats.operators.skew import lookup_join
from reelstats.sources.workspace import run_folder

ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I)
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]{32,}")
#: Bytes as 1 where lower-case hexadecimal and 0 elsewhere, to find long runs fast.
IS_HEX = bytes(49 if chr(c) in "0123456789abcdef" else 48 for c in range(256))
#: Letters outside ASCII that are an S, K or I in another case, as in "to\u212aen".
OTHER_CASE = {"\u017f": "s", "\u212a": "k", "\u0131": "i", "\u0130": "i"}
#: A name that an assignment must contain.
NAMES = (b"passw", b"secret", b"token", b"apikey", b"api_key")

#: Rule names in the order of findings, with the version of each.  Raise a
#: version when its rule changes: old content is then scanned again for it.
RULES = {"assign": 2, "access": 1, "hex": 1}
REDACTED = "[REDACTED]"

FINDINGS = "array<struct<start:int,rule:int,end:int>>"
SCANNED = f"blob binary, rules array<string>, spans {FINDINGS}"


def _assign(text: bytes) -> Iterator[tuple[int, int]]:
    low = text.lower()
    if any(name in low for name in NAMES):
        yield from (m.span() for m in ASSIGN.finditer(text) if len(m[2]) >= 8)


def _access(text: bytes) -> Iterator[tuple[int, int]]:
    if b"AKIA" in text:
        yield from (m.span() for m in ACCESS.finditer(text) if len(m[0]) >= 16)


def _hex(text: bytes) -> Iterator[tuple[int, int]]:
    if b"1" * 32 in text.translate(IS_HEX):
        yield from (m.span() for m in HEX.finditer(text))


SCANNERS = {"assign": _assign, "access": _access, "hex": _hex}


def find_secrets(text: str, rules: Iterable[str] = tuple(RULES)) -> list[tuple[int, int, int]]:
    """(start, rule number, end) of every secret in code points, in text order."""
    if not text.isascii():
        for letter, plain in OTHER_CASE.items():
            text = text.replace(letter, plain)
    # One byte for each code point: other characters outside ASCII match no rule.
    raw = text.encode("ascii", "replace")
    order = list(RULES)
    return sorted((start, order.index(rule), end) for rule in rules for start, end in SCANNERS[rule](raw))


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in words.blocks(batches):
        todo = block.column("todo").to_pylist()
        spans = [[dict(zip(("start", "rule", "end"), s)) for s in
                  find_secrets(text or "", [r.partition(":")[0] for r in rules])]
                 for text, rules in zip(block.column("text").to_pylist(), todo)]
        yield pa.RecordBatch.from_arrays(
            [block.column("blob"), pa.array(todo, pa.list_(pa.string())),
             pa.array(spans, pa.list_(pa.struct([(n, pa.int32()) for n in ("start", "rule", "end")])))],
            ["blob", "rules", "spans"])


def _ledger(spark: SparkSession, path: str) -> DataFrame:
    """All entries of the ledger at ``path``; empty before the first run."""
    try:
        return spark.read.schema(SCANNED).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], SCANNED)


def scan_secrets(docs: DataFrame, ledger: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Secrets of every row, scanning only what the ledger has not seen.

    Returns one row per input row: ``doc_id``, ``blob`` (SHA-256 of the text)
    and ``spans``, an array of (start, rule, end) in text order: code points, end
    exclusive, ``rule`` an index into :data:`RULES`.  It is empty for a null or
    empty text.  Entries for new content are appended to the Parquet table
    ``ledger``; a run that stops before that is simply repeated.
    """
    spark = docs.sparkSession
    current = F.array(*[F.lit(f"{rule}:{version}") for rule, version in RULES.items()])
    texts = (docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
             .withColumn("blob", F.unhex(F.sha2("text", 256)))
             .withColumn("carrier", F.xxhash64("doc_id", "blob")))
    rows = saved(texts.drop("text"), "blobs")
    seen = (_ledger(spark, ledger).groupBy("blob")
            .agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("seen")))
    # Rules travel as one text, which keeps the broadcast list of unseen content small.
    todo = saved(rows.groupBy("blob").agg(F.min("carrier").alias("carrier"))
                 .join(seen, "blob", "left")
                 .select("carrier", F.array_except(current, F.coalesce("seen", F.array().cast("array<string>")))
                         .alias("todo"))
                 .where(F.size("todo") > 0).select("carrier", F.array_join("todo", ",").alias("todo")), "unseen-blobs")
    unseen = lookup_join(texts, todo, "carrier", "inner").select("blob", "text", F.split("todo", ",").alias("todo"))
    map_batches(unseen, _scan, SCANNED).write.mode("append").parquet(ledger)

    valid = F.filter("rules", lambda r: F.array_contains(current, r))
    number = F.transform(valid, lambda r: F.array_position(current, r) - 1)
    found = (_ledger(spark, ledger).where(F.size("spans") > 0)
             .withColumn("now", number)
             .withColumn("spans", F.expr("filter(spans, s -> array_contains(now, cast(s.rule as bigint)))"))
             .groupBy("blob").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("spans")))).alias("spans")))
    return (lookup_join(rows.drop("carrier"), saved(found, "findings"), "blob", "left")
            .select("doc_id", "blob", F.coalesce("spans", F.array().cast(FINDINGS)).alias("spans")))


def redact_secrets(docs: DataFrame, ledger: str) -> DataFrame:
    """``docs`` with every secret replaced by a mark; other texts stay as they are.

    ``n_chars``, where there is such a column, follows the new text.
    """
    found = (scan_secrets(docs, ledger).where(F.size("spans") > 0).groupBy("blob")
             .agg(F.any_value("spans").alias("_spans")))
    joined = lookup_join(docs.withColumn("_blob", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))),
                         saved(found.withColumnRenamed("blob", "_blob"), "redactions"), "_blob", "left")
    # Walk over the spans, keeping the text between them.
    cleaned = F.expr(f"""
        aggregate(_spans, struct('' as done, 0 as upto),
            (a, s) -> struct(
                case when s.start < a.upto then a.done
                     else concat(a.done, substring(text, a.upto + 1, s.start - a.upto), '{REDACTED}') end as done,
                greatest(a.upto, s.end) as upto),
            a -> concat(a.done, substring(text, a.upto + 1)))""")
    out = joined.withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(cleaned))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        out = out.withColumn("n_chars", F.when(F.col("_spans").isNull(), F.col("n_chars"))
                             .otherwise(F.char_length("text").cast(kind)))
    return out.select(docs.columns)


def run_scan_secrets(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """Secrets of every document: counts by rule, the spans as text and their hash."""
    found = scan_secrets(read(spark, folder, "documents"), ledger or run_folder(spark, "secret-ledger"))
    names = F.array(*[F.lit(rule) for rule in RULES])
    text = F.array_join(F.transform("spans", lambda s: F.concat_ws(
        ":", F.element_at(names, s["rule"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")
    counts = [F.size(F.filter("spans", lambda s, i=i: s["rule"] == i)).cast("long").alias(f"n_{rule}")
              for i, rule in enumerate(RULES)]
    return found.select("doc_id", *counts, F.sha2(text, 256).alias("base_sha256"), text.alias("spans"))
