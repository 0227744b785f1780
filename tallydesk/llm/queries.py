"""Predefined corpus queries over a data directory, each a function `(spark, data_dir) -> DataFrame`.

Queries process full tables and texts. Large outputs are replaced by digests that can be compared across runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from tallydesk.llm.byte_pairs import BytePairCodec
from tallydesk.llm.inputs import read_documents, load, vocabulary_path
from tallydesk.llm.language_model import score_texts
from tallydesk.llm.near_duplicates import near_duplicate_groups
from tallydesk.llm.packing import tokenize_and_chunk, estimate_chunk_count, pack_chunks
from tallydesk.llm.passages import cut_repeated_passages
from tallydesk.llm.personal_data import find_personal_data
from tallydesk.llm.quality import (
    MIN_QUALITY_SCORE,
    QualityClassifier,
    fit_quality_classifier,
)
from tallydesk.llm.search import quantize_embeddings, find_top_k_inner_products
from tallydesk.llm.urls import RULE_SCHEMA, classify_urls
from tallydesk.session import create_literal_df

URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
BYTE_PAIR_RANKS = "byte_bpe_multi_50k.tiktoken"
COUNTED_KINDS = ("email", "ip", "card", "phone")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document, and report what was removed."""
    deduplicated = cut_repeated_passages(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.select("doc_id", "cut_words", "cut_spans", "text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality. A quarter of the labels are held out for evaluation."""
    score = quality_classifier(spark, data_dir).score(col("text"))
    scored = read_documents(spark, data_dir).select(
        "doc_id", _is_holdout_label().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and the matching rule. Pages that match no rule are allowed."""
    return classify_urls(
        load(spark, data_dir, "pages"), create_literal_df(spark, URL_RULES, RULE_SCHEMA)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a similarity threshold of 0.85 and flag the one to keep in each group."""
    return near_duplicate_groups(read_documents(spark, data_dir), similarity=0.85)


def packed_chunks(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into 4096-token sequences and return each chunk's position and token id checksum."""
    docs = read_documents(spark, data_dir)
    chunks = (
        document_chunks(docs, tokenizer_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )
    packed = pack_chunks(chunks, estimate_chunk_count(docs))
    return packed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, with counts and a digest of the email, IP address, card and phone spans."""

    def serialize_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(entries, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    doc_spans = read_documents(spark, data_dir).select(
        "doc_id", find_personal_data(col("text")).alias("found")
    )
    return doc_spans.select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in COUNTED_KINDS
        ],
        sha2(serialize_spans(filter_by_kind(*COUNTED_KINDS)), 256).alias("base_sha256"),
        serialize_spans(col("found")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 inner-product neighbors of every 50th embedding, after quantizing to integers at scale 256."""
    vectors = quantize_embeddings(load(spark, data_dir, "embeddings"))
    return find_top_k_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and decoded text."""
    codec = BytePairCodec.from_file(vocabulary_path(BYTE_PAIR_RANKS, tokenizer_dir))
    return codec.encode(read_documents(spark, data_dir)).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2("id_bytes", 256).alias("ids_sha256"),
        sha2(codec.decode(col("ids")), 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability and perplexity. A fifth of the documents are held out from training."""
    scores = score_texts(read_documents(spark, data_dir), train_on=_assign_fold(5) != 1)
    return scores.selectExpr(
        "doc_id",
        "NOT trained_on AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "unigram_score AS base_score",
        "score",
        "perplexity",
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Fit a quality classifier on the documents in `data_dir`, excluding holdout labels."""
    return fit_quality_classifier(
        read_documents(spark, data_dir),
        load(spark, data_dir, "labels").filter(~_is_holdout_label()),
    )


def document_chunks(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and chunk `docs` for packing. This tokenizer drops whitespace, so words can be encoded independently."""
    return tokenize_and_chunk(
        docs,
        vocabulary_path(PACKING_TOKENIZER, tokenizer_dir),
        END_OF_DOCUMENT,
        word_by_word=True,
    )


def _is_holdout_label() -> Column:
    return _assign_fold(4) == 2


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds
