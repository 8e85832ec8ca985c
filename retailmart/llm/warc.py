"""Web archives (WARC): written by Spark's text writer, read back in parallel from any split of any file.

A record begins with ``WARC/1.``, but a payload may hold the same characters.  So readers cut files at every
such place, and each task says where the record would end that begins there.  Only records that a chain of
such successors reaches from the start of the file are real.
"""

from __future__ import annotations

import base64
import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailmart.llm.storage import stored

MAGIC = b"WARC/1."
RECORD_END = "\r\n\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PAGE_URN = "urn:page:"
HEADERS = {"record_type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri",
           "refers_to": "warc-refers-to", "declared_digest": "warc-payload-digest"}
COPY_WORDS = 1 << 19  # of 64 bits each, to tell which payloads may have copies
CANDIDATES = ("file string, block long, at long, size long, body_at long, length long, payload_bytes long, "
              "payload_digest string, " + ", ".join(f"{name} string" for name in HEADERS))


def base32(sha1: Column) -> Column:
    """A hexadecimal SHA-1 in upper-case base32, the usual form in web archives: ten digits become eight."""
    parts = [F.lpad(F.conv(F.substring(sha1, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _with_latest(texts: DataFrame) -> DataFrame:
    """``texts`` with ``latest``: the largest ``page_id`` with the same ``digest``, or null if no other row has it.

    Only rows that may have copies are shuffled, as payloads are large.  Every digest has a bit in a table of
    bounded size; where no copied digest has set it, a row has no copy.
    """
    copied = stored(texts.groupBy("digest").agg(F.max("page_id").alias("latest"), F.count("*").alias("copies"))
                    .where("copies > 1").drop("copies"), "warc-copied")
    word = F.xxhash64("digest").bitwiseAND(F.lit(COPY_WORDS - 1)).alias("word")
    bit = F.shiftrightunsigned(F.xxhash64("digest"), 58).cast("int").alias("bit")
    words = copied.select(word, bit).groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
    marked = texts.select("*", word, bit).join(F.broadcast(words), "word", "left")
    may_repeat = F.getbit("bits", "bit") == 1
    single = marked.where(~F.coalesce(may_repeat, F.lit(False))).withColumn(
        "latest", F.lit(None).cast(copied.schema["latest"].dataType))
    return single.unionByName(marked.where(may_repeat).join(copied, "digest", "left")).drop("word", "bit", "bits")


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, date: str = "2026-01-01T00:00:00Z",
                   ) -> None:
    """Write one record per page (``page_id``, ``url``, ``html``) into WARC files under ``folder``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one with the largest ``page_id``
    is a response with the payload; the others are revisits that refer to it.  Smaller payloads are always
    written.  A null html is an empty payload; white space in a url is percent-encoded.  Rows that repeat a
    ``page_id`` and payload are responses if the first of them is.  ``pages`` is read three times, so that
    payloads without copies need no shuffle.
    """
    html = F.coalesce("html", F.lit(""))
    texts = pages.select("page_id", "url", html.alias("html"), F.octet_length(html).alias("bytes"),
                         F.sha1(html).alias("digest"))
    revisit = ((F.col("bytes") >= min_revisit_bytes) & F.col("latest").isNotNull()
               & ~F.col("page_id").eqNullSafe(F.col("latest")))
    page = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    uri = F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "%20")
    block_bytes = F.when(revisit, 0).otherwise(F.col("bytes")) + len(HTTP_HEAD)
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"\r\nWARC-Record-ID: <{PAGE_URN}"), page, F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), uri,
        F.lit("\r\nWARC-Payload-Digest: sha1:"), base32(F.col("digest")),
        F.when(revisit, F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                  f"\r\nWARC-Refers-To: <{PAGE_URN}"), F.col("latest").cast("string"), F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), block_bytes.cast("string"),
        F.lit("\r\n\r\n" + HTTP_HEAD))
    record = F.concat(head, F.when(revisit, "").otherwise(F.col("html")))
    _with_latest(texts).select(record.alias("value")).write.option("lineSep", RECORD_END).text(folder)


def _parse(chunk: bytes) -> tuple | None:
    """What a record's header says, if ``chunk`` (what follows the magic) begins with one."""
    end = chunk.find(b"\r\n\r\n")
    lines = chunk[:max(end, 0)].split(b"\r\n")
    fields = {k.strip().lower().decode("latin-1"): v.strip().decode("utf-8", "replace")
              for k, _, v in (line.partition(b":") for line in lines[1:])}
    length = fields.get("content-length", "")
    if end < 0 or not (length.isascii() and length.isdigit()):
        return None
    return end + 4, int(length), fields


def payload_of(block: bytes, content_type: str) -> bytes:
    """A record block without the HTTP header, if it has one."""
    return block.partition(b"\r\n\r\n")[2] if content_type.startswith("application/http") else block


def _pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The files under ``folder`` cut at every magic: ``chunk`` is what follows one, up to the next."""
    raw = spark.read.option("lineSep", MAGIC.decode()).text(folder)
    return raw.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                      F.col("value").cast("binary").alias("chunk"))


def _numbered(batches):
    """Chunks with their place in their split, in bytes: rows of a split come in order."""
    split, at = None, 0
    for batch in batches:
        for file, block, chunk in zip(batch["file"], batch["block"], batch["chunk"]):
            if split != (file, block):
                split, at = (file, block), 0
            yield file, block, at, chunk
            at += len(chunk) + len(MAGIC)


def _candidates(batches):
    rows = []
    for file, block, at, chunk in _numbered(batches):
        found = _parse(chunk) if at or block else None  # a file's first chunk stands before any magic
        row = [file, block, at, len(chunk), None, None, None, None, *[None] * len(HEADERS)]
        if found:
            body_at, length, fields = found
            row[4:6] = body_at, length
            row[8:] = [fields.get(name) for name in HEADERS.values()]
            if len(chunk) >= body_at + length:  # else the payload goes on in later chunks
                payload = payload_of(chunk[body_at:body_at + length], fields.get("content-type", ""))
                row[6:8] = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
        rows.append(row)
        if len(rows) == 5000:
            yield _frame(rows)
            rows = []
    yield _frame(rows)


def _frame(rows: list) -> pd.DataFrame:
    names = [c.split()[0] for c in CANDIDATES.split(", ")]
    return pd.DataFrame(rows, columns=names).astype({c: "Int64" for c in ("body_at", "length", "payload_bytes")})


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """An index of the records in the WARC files under ``folder``.

    Returns ``file``, ``offset``, ``record_type``, ``record_id``, ``target_uri``, ``refers_to``, ``declared_digest``,
    ``payload_bytes`` and ``payload_digest`` (computed from the payload).  What follows a damaged record in
    its file is left out, as nothing vouches for it.  Files must be uncompressed.
    """
    chunks = stored(_pieces(spark, folder).mapInPandas(_candidates, CANDIDATES), "warc-candidates")
    placed = _placed(chunks)
    records = reachable(placed.where("length is not null").withColumn(
        "successor", F.col("offset") + len(MAGIC) + F.col("body_at") + F.col("length") + len(RECORD_END)))
    columns = ["file", "offset", *HEADERS, "payload_bytes", "payload_digest"]
    whole = records.where("payload_bytes is not null").select(columns)
    cut = records.where("payload_bytes is null")
    if cut.isEmpty():
        return whole
    return whole.unionByName(_joined_payloads(spark, folder, cut).select(columns))


def _placed(chunks: DataFrame) -> DataFrame:
    """Chunks with the place of their magic in the file, as ``offset``.

    Splits know only their own bytes: where each begins is the sum of those before it.  Two reads may split files
    differently, so ``chunks`` must be a stored table of a single read.
    """
    splits = chunks.groupBy("file", "block").agg(F.sum(F.col("size") + len(MAGIC)).alias("bytes"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    begins = splits.select("file", "block", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("begin"))
    return (chunks.join(begins, ["file", "block"])
            .withColumn("offset", F.col("begin") + F.col("at") - len(MAGIC)).drop("begin"))


def reachable(candidates: DataFrame) -> DataFrame:
    """The candidates that the chain of successors from offset 0 of their file reaches.

    ``candidates`` has ``file``, ``offset`` and ``successor``.  Candidates that follow each other without a gap
    form a run: whoever enters it reaches all that follows.  Pointers between runs are then doubled until
    they leave the file, so even a chain with a false record in every payload takes log(n) rounds.
    """
    order = Window.partitionBy("file").orderBy("offset")
    follows = F.coalesce(F.lag("successor").over(order) == F.col("offset"), F.lit(False))
    runs = (candidates.withColumn("begins", (~follows).cast("long"))
            .withColumn("run", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0))))
    runs = stored(runs.drop("begins"), "warc-runs")
    exits = runs.groupBy("file", "run").agg(F.max_by("successor", "offset").alias("entry"))
    targets = runs.select("file", F.col("offset").alias("entry"), F.col("run").alias("to"))
    jumps = stored(exits.join(targets, ["file", "entry"]).select("file", "run", "to", "entry"), "warc-jumps")
    reached = runs.where("offset = 0").select("file", "run", F.col("offset").alias("entry"))
    while not jumps.isEmpty():
        further = reached.select("file", "run").join(jumps, ["file", "run"]).select(
            "file", F.col("to").alias("run"), "entry")
        reached = stored(reached.unionByName(further), "warc-reached")
        second = jumps.select("file", F.col("run").alias("to"), F.col("to").alias("next"), F.col("entry").alias("then"))
        jumps = stored(jumps.join(second, ["file", "to"]).select(
            "file", "run", F.col("next").alias("to"), F.col("then").alias("entry")), "warc-jumps")
    return runs.join(reached, ["file", "run"]).where("offset >= entry").drop("entry", "run")


def _joined_payloads(spark: SparkSession, folder: str, cut: DataFrame) -> DataFrame:
    """Records whose payload holds the magic, with its size and digest: their files are read again, chunks joined."""

    def number(batches):
        for file, block, at, chunk in _numbered(batches):
            yield pd.DataFrame({"file": [file], "block": [block], "at": [at], "size": [len(chunk)], "chunk": [chunk]})

    @F.pandas_udf("payload_bytes long, payload_digest string")
    def digest(chunks: pd.Series) -> pd.DataFrame:
        payloads = []
        for parts in chunks:
            joined = MAGIC.join(p["chunk"] for p in parts)
            body_at, length, fields = _parse(joined)
            payloads.append(payload_of(joined[body_at:body_at + length], fields.get("content-type", "")))
        return pd.DataFrame({"payload_bytes": [len(p) for p in payloads],
                             "payload_digest": [base64.b32encode(hashlib.sha1(p).digest()).decode() for p in payloads]})

    chunks = _pieces(spark, folder).mapInPandas(number, "file string, block long, at long, size long, chunk binary")
    chunks = stored(chunks.join(cut.select("file").distinct(), "file", "left_semi"), "warc-chunks")
    placed = _placed(chunks).withColumnRenamed("offset", "place")
    records = cut.drop("payload_bytes", "payload_digest", "block", "at", "size")
    # A record's chunks: file and offset range join them, by megabytes so that the join is on equal keys.
    step = 1 << 20
    spread = records.withColumn("mb", F.explode(F.sequence(F.floor(F.col("offset") / step),
                                                           F.floor(F.col("successor") / step))))
    parts = (placed.withColumn("mb", F.floor(F.col("place") / step)).join(spread, ["file", "mb"])
             .where("place >= offset and place < successor")
             .groupBy("file", "offset").agg(F.array_sort(F.collect_list(F.struct("place", "chunk"))).alias("parts")))
    return records.join(parts, ["file", "offset"]).withColumn("found", digest("parts")).select("*", "found.*")
