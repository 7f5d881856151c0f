r"""Write captured pages as WARC archives and read archives back as one row per capture.

A capture is written as up to three records: the response, the request and metadata, the latter two with the
response's id as ``WARC-Concurrent-To``. A payload of at least ``REPEATED_FROM`` bytes is stored once, with the
smallest capture id that has it; other captures of it are ``revisit`` records that refer to that response.

Reading cuts archives at the version line, so large files are read by many tasks. A payload may hold such a
line itself: where a record is shorter than its declared length, all cuts of that file are put in order and joined
until each record is whole. Records are then assembled into captures through their concurrent-to ids, which may point
from a request or metadata to the response, from the response to them, or from metadata to the request.

Everything is a Spark column expression, and files are written by Spark, so that lost tasks are repeated. One record
must fit in a row. Archives may be plain or compressed with gzip (names ending in ``.gz``).

Edge cases: a NULL payload is empty; a NULL URL, date, request or metadata is left out. Repeated capture ids with
equal payloads are all responses, and give one row each with one merged request. A NULL id is written as ``null`` and
never stands for another's payload. Requests or metadata without a response form a capture of their own, with
NULL in the response's columns. An empty table writes an archive without records. Other columns are not read.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import stash

VERSION = "WARC/1."
REPEATED_FROM = 100
ID = "urn:capture:"
MAIN = ["response", "revisit", "resource", "conversion"]
NL = "\r\n"


def _line(name: str, value: Column) -> Column:
    """A header line; line ends inside the value are percent-encoded, and a NULL value gives no line."""
    safe = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.concat(F.lit(f"{name}: "), safe, F.lit(NL))


def _record(kind: Column, record_id: Column, block: Column, content_type: str, more: list[Column]) -> Column:
    """One record up to the last line end, or NULL without a block."""
    lines = [_line("WARC-Type", kind), _line("WARC-Record-ID", record_id), *more, _line("Content-Type", F.lit(content_type)), _line("Content-Length", F.octet_length(block))]
    return F.concat(F.lit(f"{VERSION}1{NL}"), F.concat_ws("", *lines), F.lit(NL), block, F.lit(NL))


def write_archives(captures: DataFrame, path: str) -> None:
    """Write rows of (id, url, fetched_at, payload, request, metadata) to a new folder of archives.

    ``payload`` is text or bytes, ``request`` the text of the HTTP request, ``metadata`` lines of ``name: value``.
    """
    payload = F.coalesce(F.col("payload").cast("string"), F.lit(""))
    rows = captures.select("id", "url", "fetched_at", "request", "metadata", payload.alias("payload"), F.octet_length(payload).alias("size"), F.sha2(payload.cast("binary"), 256).alias("digest"))
    shared = rows.where(F.col("size") >= REPEATED_FROM).groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("times"))
    # Stored first, so that adaptive execution can split the join at a payload that very many captures share.
    rows = rows.join(stash(shared.where("times > 1").select("digest", "first"), "shared-payloads"), "digest", "left")

    named = lambda key, part: F.concat(F.lit(f"<{ID}"), F.coalesce(key.cast("string"), F.lit("null")), F.lit(f":{part}>"))
    main = named(F.col("id"), "response")
    again = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{NL}Content-Type: text/html; charset=utf-8{NL}Content-Length: "), F.col("size").cast("string"), F.lit(NL + NL))
    date = _line("WARC-Date", F.date_format("fetched_at", "yyyy-MM-dd'T'HH:mm:ss'Z'"))
    common = [date, _line("WARC-Target-URI", F.col("url"))]
    digest = _line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest")))
    refers = _line("WARC-Refers-To", F.when(again, named(F.col("first"), "response")))
    profile = _line("WARC-Profile", F.when(again, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))
    with_main = [*common, _line("WARC-Concurrent-To", main)]
    records = [
        _record(F.when(again, "revisit").otherwise("response"), main, F.when(again, http).otherwise(F.concat(http, "payload")), "application/http;msgtype=response", [*common, digest, refers, profile]),
        _record(F.lit("request"), named(F.col("id"), "request"), F.col("request"), "application/http;msgtype=request", with_main),
        _record(F.lit("metadata"), named(F.col("id"), "metadata"), F.col("metadata"), "application/warc-fields", with_main),
    ]
    rows.select(F.concat_ws(NL, *records).alias("value")).write.option("lineSep", NL).text(path)


def _field(name: str) -> Column:
    found = F.rtrim(F.regexp_extract("header", rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1))
    return F.when(found != "", found)


def _whole_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives as text without its version line's beginning, and its header."""
    place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at")]
    pieces = spark.read.option("lineSep", VERSION).option("recursiveFileLookup", "true").text(path).select("value", *place)
    # Comparing bytes here spares decoding every payload.
    header = F.when(F.col("value").startswith("0" + NL) | F.col("value").startswith("1" + NL), F.substring_index("value", NL + NL, 1))
    folded = header.contains(NL + " ") | header.contains(NL + "\t")
    pieces = pieces.withColumn("header", F.when(folded, F.regexp_replace(header, r"\r\n[ \t]+", " ")).otherwise(header))
    needed = F.octet_length(header) + 4 + _field("Content-Length").cast("long")
    pieces = pieces.withColumn("needed", needed).withColumn("size", F.octet_length("value"))
    whole = F.coalesce(F.col("needed") <= F.col("size"), F.lit(False))
    broken = stash(pieces.where(~whole & (F.col("size") > 0)).select("file").distinct(), "cut-archives")
    records = pieces.where(whole).join(broken, "file", "left_anti").select("value", "header")
    return records if broken.isEmpty() else records.unionAll(_rejoined(pieces.join(broken, "file", "left_semi")))


def _rejoined(pieces: DataFrame) -> DataFrame:
    """Records of archives whose payloads hold version lines. Only sizes are put in order per file, not texts."""
    pieces = stash(pieces, "archive-cuts")

    def heads(cuts: pd.DataFrame) -> pd.DataFrame:
        cuts = cuts.sort_values(["block", "at"], ignore_index=True)
        head, missing, found = None, 0.0, []
        for at, size, needed in zip(cuts["at"], cuts["size"], cuts["needed"]):
            if missing > 0:
                missing -= size + len(VERSION)
            else:
                head, missing = (None, 0.0) if pd.isna(needed) else (at, needed - size)
            found.append(head)
        return pd.DataFrame({"at": cuts["at"], "head": pd.array(found, dtype="Int64")})

    owners = pieces.select("file", "block", "at", "size", "needed").groupBy("file").applyInPandas(heads, "at long, head long")
    parts = pieces.join(owners, "at").where("head is not null").groupBy("head")
    joined = parts.agg(F.sort_array(F.collect_list(F.struct("block", "at", "value"))).alias("parts"), F.max(F.when(F.col("at") == F.col("head"), F.col("header"))).alias("header"))
    return joined.select(F.array_join("parts.value", VERSION).alias("value"), "header")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives below ``path``.

    Columns: record_id, kind, url, date, concurrent_to (list), refers_to, http_header, payload (bytes), payload_bytes and
    payload_digest (SHA-256). A revisit has the size and digest that it declares, and no payload.
    """
    concurrent = F.regexp_extract_all("header", F.lit(r"(?im)^WARC-Concurrent-To:\s*(<[^>\r\n]*>)"), F.lit(1))
    fields = {"record_id": "WARC-Record-ID", "url": "WARC-Target-URI", "date": "WARC-Date", "refers_to": "WARC-Refers-To", "declared": "WARC-Payload-Digest", "content": "Content-Type"}
    size = _field("Content-Length").cast("int")
    # The block starts after the header as it is stored, folded lines included.
    begin = F.octet_length(F.substring_index("value", NL + NL, 1)) + 5
    records = _whole_records(spark, path).select(
        F.lower(_field("WARC-Type")).alias("kind"), concurrent.alias("concurrent_to"), *(_field(name).alias(column) for column, name in fields.items()),
        F.substring(F.col("value").cast("binary"), begin, size).alias("content_block"),
    )
    http = F.when(F.col("content").startswith("application/http"), F.substring_index(F.col("content_block").cast("string"), NL + NL, 1))
    records = records.withColumn("http_header", http)
    after = F.coalesce(F.octet_length("http_header") + 5, F.lit(1))
    records = records.withColumn("payload", F.when(F.col("kind") != "revisit", F.substring("content_block", after, F.octet_length("content_block"))))
    declared = F.regexp_extract("http_header", r"(?im)^Content-Length:[ \t]*(\d+)", 1)
    size = F.when(F.col("kind") == "revisit", F.when(declared != "", declared).cast("long")).otherwise(F.octet_length("payload").cast("long"))
    digest = F.when(F.col("kind") == "revisit", F.substring_index("declared", ":", -1)).otherwise(F.sha2("payload", 256))
    return records.select("record_id", "kind", "url", "date", "concurrent_to", "refers_to", "http_header", "payload", size.alias("payload_bytes"), digest.alias("payload_digest"))


def assemble(records: DataFrame) -> DataFrame:
    """One row per capture: the response's columns, its request, and a list of its metadata.

    Ids and the small records are stored first. Of the responses, only what is selected is read and shuffled.
    """
    main = records.where(F.col("kind").isin(MAIN))
    text = F.when(~F.col("kind").isin(MAIN), F.col("payload").cast("string")).alias("payload")
    records = stash(records.select("record_id", "kind", "concurrent_to", "http_header", text), "archive-index")
    responses, text = records.where(F.col("kind").isin(MAIN)), F.col("payload").alias("text")
    requests = records.where("kind = 'request'").select("record_id", "concurrent_to", F.struct("http_header", text).alias("request"))
    metadata = records.where("kind = 'metadata'").select("record_id", "concurrent_to", text)

    known = responses.select(F.explode(F.array_union(F.array("record_id"), "concurrent_to")).alias("link"), F.col("record_id").alias("capture"))
    requests = _attached(requests, known)
    known = known.unionAll(requests.select("record_id", "capture"))
    asked = requests.groupBy("capture").agg(F.min("request").alias("request"))
    told = _attached(metadata, known).groupBy("capture").agg(F.sort_array(F.collect_set("text")).alias("metadata"))
    others = asked.join(told, "capture", "full")
    return main.drop("concurrent_to").join(others, main["record_id"] == others["capture"], "full").withColumn("capture", F.coalesce("capture", "record_id"))


def _attached(records: DataFrame, known: DataFrame) -> DataFrame:
    """The records with the capture that they or their concurrent records belong to."""
    links = records.select("record_id", F.explode(F.array_union(F.array("record_id"), "concurrent_to")).alias("link"))
    found = links.join(known, "link").groupBy("record_id").agg(F.min("capture").alias("found"))
    alone = F.coalesce("found", F.get("concurrent_to", F.lit(0)), "record_id")
    return records.join(found, "record_id", "left").withColumn("capture", alone).drop("found")


def capture_key(record_id: Column | str) -> Column:
    """The id that a capture was written with, from the id of one of its records."""
    key = F.regexp_extract(record_id, rf"^<{ID}(.*):\w+>$", 1)
    return F.when(~key.isin("", "null"), key)
