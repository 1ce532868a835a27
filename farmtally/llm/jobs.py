"""Jobs that run the operators on the tables in a data directory and return a compact, comparable result per row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farmtally.execution import resolve_output_dir
from farmtally.llm import pii_candidates, secret_scan
from farmtally.llm.byte_bpe import encode_and_decode, load_ranks
from farmtally.llm.embedding_dedup import find_near_duplicate_vectors
from farmtally.llm.neighbours import find_nearest_neighbours
from farmtally.llm.packing import pack_documents, explode_pieces
from farmtally.llm.pii import fit_pii_model, scan_personal_data
from farmtally.llm.pii_examples import generate_synthetic_examples
from farmtally.llm.quality import QualityModel, fit_quality_model, score_quality
from farmtally.llm.simhash import find_near_duplicate_groups
from farmtally.llm.tables import read_table
from farmtally.llm.token_files import read_token_files, write_token_files


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hexadecimal and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed sequences, with a checksum of its token ids."""
    return checksum_pieces(
        pack_documents(read_table(spark, data_dir, "documents"))
    ).drop("ids")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether its label was ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_quality(
        docs, fit_on_training_split(docs, read_table(spark, data_dir, "labels"))
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, query_every: int = 20
) -> DataFrame:
    """Return each query's 20 nearest neighbours by inner product, excluding the query itself.

    Queries are the embeddings whose id is a multiple of ``query_every``.
    """
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings.filter(F.col("vec_id") % query_every == 0), embeddings
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count (cosine similarity >= 0.9), component id and ``kept`` flag."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of the secrets detected in each document, without the secret values."""
    return _summarize_spans(
        secret_scan.scan_secrets(read_table(spark, data_dir, "documents")),
        secret_scan.RULE_KINDS,
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PII spans in each document, using a model trained on synthetic examples injected into the corpus."""
    docs = read_table(spark, data_dir, "documents")
    return _summarize_spans(
        scan_personal_data(docs, fit_pii_model(generate_synthetic_examples(docs))),
        pii_candidates.RULE_KINDS,
    )


def bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return its token count and digests of the token ids and decoded bytes."""
    return encode_and_decode(
        read_table(spark, data_dir, "documents"), load_ranks()
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as token files, then read them back and return each document's offset and checksum."""
    token_dir = resolve_output_dir(spark, output_dir)
    write_token_files(read_table(spark, data_dir, "documents"), token_dir)
    return read_token_files(spark, token_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def fit_on_training_split(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit a quality model, holding out a deterministic 25% of the labels for evaluation."""
    return fit_quality_model(docs, labels.filter(~_is_held_out()))


def checksum_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into pieces and add a CRC-32 of each piece's token ids."""
    pieces = explode_pieces(sequences).withColumn("ids_crc32", F.crc32("ids"))
    return pieces.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _summarize_spans(scan_results: DataFrame, rule_kinds: Sequence[str]) -> DataFrame:
    """Return per-kind counts and a digest of the rule-based spans, plus all spans formatted as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(rule_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    rule_spans = F.filter("spans", lambda span: span.by_rule)
    digest = F.sha2(format_spans(rule_spans), 256).alias("base_sha256")
    return scan_results.select(
        "doc_id",
        *map(count_spans, rule_kinds),
        digest,
        format_spans(F.col("spans")).alias("spans"),
    )
