"""Queries that run the corpus operators on a data directory's tables and return compact reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    expr,
    ifnull,
    lit,
    sha2,
    shiftright,
)

from moodmill.frames import repartition_if_small, union_all
from moodmill.llm import bpe
from moodmill.llm.batches import limit_arrow_batch_size
from moodmill.llm.chat import DEFAULT_TEMPLATE, format_chats
from moodmill.llm.decontamination import find_contamination
from moodmill.llm.digests import ids_sha256, sha256_of_parts
from moodmill.llm.embeddings import group_by_cosine_similarity
from moodmill.llm.frames import join_lookup, literal_table
from moodmill.llm.jaccard import group_by_jaccard_similarity
from moodmill.llm.lines import deduplicate_lines
from moodmill.llm.piece_model import read_piece_model
from moodmill.llm.pii import fit_pii_model, detect_pii
from moodmill.llm.pii_examples import generate_synthetic_examples
from moodmill.llm.pii_patterns import PATTERN_KINDS
from moodmill.llm.prefix_trie import PrefixTrie
from moodmill.llm.quality import MIN_GOOD_SCORE, QualityClassifier, score_quality
from moodmill.llm.unigram import UnigramTokenizer, decode, encode
from moodmill.llm.urls import apply_rule_list, apply_mined_rules, mine_rules

# Rules applied by `url_verdicts`: (host, path prefix, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
# Spark's minimum input split size. A table with fewer bytes per core leaves some cores idle.
_LEAST_SPLIT_BYTES = 4 << 20
# Ids that differ only in this many low-order bits are collected into one row.
_LISTED_ID_BITS = 12


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read (doc_id, text) from ``documents``, partitioned for expensive per-text processing."""
    limit_arrow_batch_size(spark)
    texts = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return repartition_if_small(texts, core_bytes=_LEAST_SPLIT_BYTES)


def is_held_out() -> Column:
    """Return a predicate for the 25% of document ids whose labels are held out from training."""
    return ifnull(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Fit a quality classifier on the documents in `data_dir`, excluding held-out labels."""
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return QualityClassifier.fit(read_texts(spark, data_dir), train_labels)


def chat_report(turns: DataFrame) -> DataFrame:
    """Format conversations, parse the output, and report counts and digests per conversation."""
    text, spans = col("text"), col("loss_spans")
    parsed_cols = {
        "turns": DEFAULT_TEMPLATE.turns_of(text, col("open_role")),
        "learnt": array_join(DEFAULT_TEMPLATE.under_mask(text, spans), ""),
    }
    parts = (
        format_chats(turns)
        .withColumns(parsed_cols)
        .selectExpr(
            *("conv_id", "part", "n_parts", "learnt"),
            r"array_join(transform(turns, t -> t.role || '\n' || t.text || '\n'), '') AS said",
            "bigint(size(turns)) AS n_turns",
            "bigint(length(learnt)) AS loss_chars",
            "bigint(length(text)) AS formatted_chars",
        )
    )
    digest_cols = ("said", "learnt")
    count_cols = ("n_turns", "loss_chars", "formatted_chars")
    single_part = parts.filter("n_parts = 1").withColumns(
        {name: sha2(name, 256) for name in digest_cols}
    )
    multi_part = parts.filter("n_parts > 1")
    totals = multi_part.groupBy("conv_id").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    digests = sha256_of_parts(
        multi_part.select("conv_id", "part", *digest_cols), "conv_id", "part"
    )
    return union_all([single_part, join_lookup(totals, digests, "conv_id")]).selectExpr(
        *("conv_id", "n_turns", "said AS turns_sha256"),
        *("loss_chars", "learnt AS loss_sha256", "formatted_chars"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by `URL_RULES`, falling back to rules mined from matched pages."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    rule_verdicts = apply_rule_list(
        pages, literal_table(spark, URL_RULES, "host", "path", "verdict")
    )
    return apply_mined_rules(rule_verdicts, mine_rules(rule_verdicts)).selectExpr(
        "page_id",
        "host",
        "path",
        "rule",
        "ifnull(verdict, mined_verdict) AS verdict",
        "mined_rule",
        "mined_confidence",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted class and holdout flag."""
    scored = score_quality(
        read_texts(spark, data_dir), quality_classifier(spark, data_dir)
    )
    predicted = (col("score") >= MIN_GOOD_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without duplicates of earlier lines, and the number removed."""
    return deduplicate_lines(read_texts(spark, data_dir))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and connected component at cosine similarity >= 0.9."""
    return group_by_cosine_similarity(read_table(spark, data_dir, "embeddings"))


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    tokenizer = UnigramTokenizer(read_piece_model())
    encoded = read_texts(spark, data_dir).withColumn("ids", encode("text", tokenizer))
    return encoded.select(
        "doc_id",
        "ids",
        expr("bigint(ifnull(array_size(ids), 0)) AS n_tokens"),
        decode("ids", tokenizer).eqNullSafe(col("text")).alias("round_trips"),
    )


def bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    model = bpe.read_bpe_model()
    ids = bpe.encode(ifnull("text", lit("")), model)
    encoded = read_texts(spark, data_dir).select("doc_id", ids.alias("ids"))
    return encoded.select(
        "doc_id",
        expr("bigint(size(ids)) AS n_tokens"),
        ids_sha256("ids").alias("ids_sha256"),
        sha2(bpe.decode("ids", model), 256).alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of regex matches, and all spans as a string."""
    texts = read_texts(spark, data_dir)
    model = fit_pii_model(generate_synthetic_examples(texts))
    detections = texts.select("doc_id", detect_pii("text", model).alias("found"))
    serialize_sql = (
        "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    )
    return detections.withColumn(
        "base", expr("filter(found, s -> s.by_pattern)")
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, s -> s.kind = '{kind}'))) n_{kind}"
            for kind in PATTERN_KINDS
        ),
        f"sha2({serialize_sql.format('base')}, 256) AS base_sha256",
        f"{serialize_sql.format('found')} AS spans",
        "bigint(size(found)) AS n_spans",
    )


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap: the matched word count and the matched items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(read_texts(spark, data_dir), benchmark).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at Jaccard >= 0.75 on five-word shingles."""
    return group_by_jaccard_similarity(read_texts(spark, data_dir))


def trie_report(trie: PrefixTrie) -> DataFrame:
    """Return each node's counts and a digest of the sorted ids of conversations ending there."""
    id_buckets = trie.endings.dropna().groupBy(
        "node", shiftright("conv_id", _LISTED_ID_BITS).alias("range")
    )
    id_lists = id_buckets.agg(
        expr("array_join(sort_array(collect_list(conv_id)), ',') AS ends")
    )
    digests = sha256_of_parts(id_lists, "node", "range", ",")
    return trie.nodes.join(digests, "node", "left").selectExpr(
        *("conv_id", "depth", "parent_conv_id"),
        *("n_convs", "n_children", "n_leaves", "saved_tokens"),
        "ifnull(ends, sha2('', 256)) AS ends_sha256",
    )
