"""Jobs that each run one training-data operator over a directory of Parquet tables and report per-row results.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id,
text), ``pages`` (page_id, url, html) and ``conversations`` (conv_id, turn, role, text). Large outputs, such as token
ids, are reported as sizes and digests so that runs are cheap to compare.
"""

import hashlib
from collections.abc import Iterable, Mapping
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from featuretable.llm import quality_classifier
from featuretable.llm.chat_layouts import normalize_turns
from featuretable.llm.chat_template import ChatTemplate, format_chats, extract_loss_text
from featuretable.llm.cross_entropy import score_cross_entropy
from featuretable.llm.decontamination import find_contamination
from featuretable.llm.near_duplicates import find_near_duplicates
from featuretable.llm.packing import tokenize_and_chunk, pack_chunks
from featuretable.llm.quality import COUNT_COLUMNS, apply_quality_rules, measure_quality
from featuretable.llm.tasks import Batches, map_batches
from featuretable.llm.token_files import read_token_files, write_token_files
from featuretable.llm.tokens import TOKEN_DTYPE, get_tokenizer_path
from featuretable.llm.toxicity import THRESHOLD, ToxicityModel, fit_toxicity
from featuretable.llm.urls import apply_url_rules
from featuretable.llm.warc import read_warc, resolve_revisits, write_warc
from featuretable.operators.combine import create_values_df
from featuretable.runtime import broadcast_if_small, materialize_table
from featuretable.sources.filesystem import join_path

SEQUENCE_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_END_ID = 0
FILE_TOKENIZER = "word_bpe_49k.json"
FILE_END_ID = 2

URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}

# Advertising, adult, gambling and spam domains in the sample crawl.
BLOCKED_DOMAINS = tuple(
    f"{site}.example.{tld}"
    for site in (
        "ads-track",
        "adult-x",
        "casino-win",
        "cheap-pills",
        "free-bets",
        "spam-farm",
    )
    for tld in ("com", "net", "org")
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def _sha256(value: Column | str) -> Column:
    return F.sha2(value, 256)


def _is_held_out() -> Column:
    return F.expr("crc32(string(doc_id)) % 4 <=> 2")


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labelled documents, holding out a quarter of the ids for evaluation."""
    train_labels = read_table(spark, data_dir, "labels").where(~_is_held_out())
    return fit_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those held out from training."""
    score = toxicity_model(spark, data_dir).score().alias("score")
    scored = read_table(spark, data_dir, "documents").select(
        "doc_id", _is_held_out().alias("held_out"), score
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every document's quality metrics against the thresholds learned for its language and source."""
    metrics = measure_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id", "lang", "source", *COUNT_COLUMNS
    )
    return apply_quality_rules(materialize_table(metrics)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("broken_rules", ",").alias("broken_rules"),
    )


def sequence_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and report the position of each chunk."""
    docs = read_table(spark, data_dir, "documents")
    chunks = tokenize_and_chunk(
        docs, get_tokenizer_path(SEQUENCE_TOKENIZER, tokenizer_dir), SEQUENCE_END_ID
    )
    return pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), docs.count()
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document fall in a 10-gram shared with the benchmark, and which items match."""
    matches = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _sha256(
            F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
        ).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def _round_trip_chats(records: DataFrame, template: ChatTemplate) -> DataFrame:
    parsed = format_chats(normalize_turns(records), template).select(
        "conv_id",
        "block",
        template.parse(F.col("formatted")).alias("turns"),
        F.when(F.isnotnull("formatted"), extract_loss_text(template)).alias("trained"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    transcript = F.expr(
        r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '')"
    )
    size_cols = {
        "n_turns": F.array_size("turns").cast("long"),
        "loss_chars": F.length("trained").cast("long"),
    }
    return parsed.withColumns({"transcript": transcript, **size_cols}).drop("turns")


def _summarize_blocks(blocks: Iterable[dict]) -> dict:
    """Return a conversation's sizes and digests from its ordered blocks, or ``{}`` if any block failed to convert."""
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    sizes = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
    for block in blocks:
        if block["formatted_chars"] is None:
            return {}
        turns_hash.update(block["transcript"].encode())
        loss_hash.update(block["trained"].encode())
        sizes = {name: size + block[name] for name, size in sizes.items()}
    return sizes | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def chat_round_trip(
    records: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format conversations, parse them back, and report the recovered turns and loss text.

    Each ``conv_id`` has either one JSON ``record`` with a null ``block``, or one record per numbered block of turns.
    The report does not depend on where a conversation is split, and is all null if any of its records fails to
    convert. Partial SHA-256 digests cannot be merged, so after formatting and parsing, a conversation's numbered blocks
    are streamed through a single task.
    """
    unsplit, split = (
        _round_trip_chats(records.where(f"block {cond}"), template)
        for cond in ("IS NULL", "IS NOT NULL")
    )
    turns_hash = _sha256("transcript").alias("turns_sha256")
    loss_hash = _sha256("trained").alias("loss_sha256")
    unsplit_report = unsplit.select(
        "conv_id", "n_turns", turns_hash, "loss_chars", loss_hash, "formatted_chars"
    )
    schema = unsplit_report.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def summarize_conversations(batches: Batches) -> Batches:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, blocks in groupby(rows, itemgetter("conv_id")):
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id} | _summarize_blocks(blocks)], arrow_schema
            )

    sorted_blocks = split.repartition("conv_id").sortWithinPartitions(
        "conv_id", "block"
    )
    return unsplit_report.union(
        map_batches(sorted_blocks, summarize_conversations, schema)
    )


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, read them back, and report each one's offset, token count and checksum."""
    tokenizer_file = get_tokenizer_path(FILE_TOKENIZER, tokenizer_dir)
    folder = write_token_files(
        read_table(spark, data_dir, "documents"),
        tokenizer_file,
        FILE_END_ID,
        output_dir,
    )
    return read_token_files(spark, folder).selectExpr(
        "doc_id",
        "start",
        f"length(ids) DIV {TOKEN_DTYPE.itemsize} AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    url_rules: Mapping[str, str] = URL_RULES,
    blocked_domains: Iterable[str] = BLOCKED_DOMAINS,
) -> DataFrame:
    """Allow or block each page's URL by the longest matching rule, falling back to the domain blocklist."""
    verdict_map = F.create_map(
        *(F.lit(item) for rule in url_rules.items() for item in rule)
    ).cast("map<string, string>")
    rules = create_values_df(spark, "rule", url_rules).select(
        F.substring_index("rule", "/", 1).alias("host"),
        F.regexp_extract("rule", "/.*", 0).alias("path"),
        verdict_map[F.col("rule")].alias("verdict"),
    )
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(
        pages, rules, create_values_df(spark, "host", blocked_domains)
    ).drop("url")


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, read them back, and report the payload each page's record resolves to."""
    records = read_warc(
        spark, write_warc(read_table(spark, data_dir, "pages"), output_dir)
    )
    payload_cols = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": _sha256("payload"),
    }
    record_metadata = materialize_table(
        records.withColumns(payload_cols).drop("payload", "url", "date")
    )
    return resolve_revisits(record_metadata, "page_id", *payload_cols).selectExpr(
        "page_id",
        "response.payload_bytes",
        "response.payload_digest",
        "record_type",
        "IF(record_type = 'revisit', response.page_id, NULL) AS refers_to",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document the ``class_id`` of its cluster of exact and near duplicates."""
    return find_near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id", "class_id"
    )


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's similarity to the documents labelled as good, relative to the whole corpus."""
    good_ids = (
        read_table(spark, data_dir, "labels")
        .where("quality = 1")
        .selectExpr("doc_id", "true AS is_good")
        .distinct()
    )
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_cross_entropy(
        docs.join(broadcast_if_small(good_ids), "doc_id", "left"), F.col("is_good")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier, holding out a fifth of the ids, and score every document."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.expr("crc32(string(doc_id)) % 5 <=> 0")
    classifier = quality_classifier.fit_quality_classifier(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    scored = quality_classifier.score_quality(docs.select("doc_id", "text"), classifier)
    predicted = (F.col("score") >= quality_classifier.THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "weakest_term",
    )
