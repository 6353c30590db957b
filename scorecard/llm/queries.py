"""One query for each operator over a folder of corpus tables."""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecard.llm import bpe, merkle, packing, quantization, repeats, retrieval, search, secrets, simhash, sketches, surrogates, toxicity, urls
from scorecard.llm.tables import read, stored

#: The host and path of each rule, and what it decides.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


#: The id that ends each document in packed sequences, and how many ids a sequence has.
END, SEQUENCE = 2, 1024
#: The same for sequences of related documents.
END_RELATED, SEQUENCE_RELATED = 1, 2048


#: Setting that holds the key of the surrogates; who knows it can tell which value became which.
SURROGATE_KEY = "spark.scorecard.surrogateKey"


def surrogate_key(spark: SparkSession) -> str:
    return spark.conf.get(SURROGATE_KEY, "corpus")


def vocabulary(name: str) -> str:
    """The path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sha256(text: str) -> Column:
    return F.sha2(F.col(text).cast("binary"), 256)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of tokens, and digests of its ids and of the text they decode to."""
    path = vocabulary("word_bpe_49k.json")
    encoded = bpe.encode(read(spark, folder, "documents").select("doc_id", "text"), path).drop("text")
    return bpe.decode(encoded, path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
        sha256("decoded").alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint and group of near duplicates of every document."""
    found = simhash.near_duplicates(read(spark, folder, "documents"), words=3, radius=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each crawled page may be used, and the rule that decides."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = read(spark, folder, "pages").select("page_id", "url")
    return urls.judge_urls(pages, rules).drop("url")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that an earlier one has."""
    cut = repeats.cut_repeats(read(spark, folder, "documents").select("doc_id", "text"), size=13)
    return cut.select("doc_id", "n_words", "n_removed", sha256("text").alias("kept_sha256"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where the tokens of every document stand in the training sequences."""
    docs = read(spark, folder, "documents")
    pieces = packing.token_pieces(docs, vocabulary("byte_bpe_50k.json"), END, SEQUENCE)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE)


def related_documents_packed(spark: SparkSession, folder: str) -> DataFrame:
    """Where the tokens of every document stand in training sequences of related documents."""
    docs = read(spark, folder, "documents")
    packed = retrieval.pack_related(docs, vocabulary("word_bpe_49k.json"), END_RELATED, SEQUENCE_RELATED)
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest inner product, for every vector whose id 50 divides."""
    vectors = read(spark, folder, "embeddings")
    return search.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """A code of eight half-bytes for every vector, how far it is off, and by label."""
    found, codebooks = quantization.compress(read(spark, folder, "embeddings").select("vec_id", "embedding", "label"))
    found = stored(found, "codes")
    by_label = found.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return found.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(quantization.codebooks_digest(codebooks)).alias("codebooks_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is, learned from four fifths of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.train(docs, read(spark, folder, "labels"), held_out)
    return toxicity.add_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's digest and the path that proves it; one document in five is checked as if its text had changed case."""
    docs, columns = read(spark, folder, "documents"), ["doc_id", "source", "lang", "n_chars", "text"]
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    lower = F.translate("text", ascii_uppercase, ascii_lowercase)
    leaves = docs.select("doc_id", "source", merkle.digest([F.col(c) for c in columns]).alias("digest"), "lang", "n_chars", "text", changed.alias("changed"))
    given = F.when(F.col("changed"), merkle.digest([*map(F.col, columns[:-1]), lower])).otherwise(F.col("digest"))
    leaves = leaves.select("doc_id", "source", "digest", given.alias("given"))
    found = merkle.manifest(stored(leaves, "digests"), group="source", order="doc_id").proofs()
    return found.select(
        "doc_id",
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        F.sha2(F.array_join("proof.siblings", "").cast("binary"), 256).alias("proof_sha256"),
        merkle.folded(F.col("given"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def documents_with_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets of the three main kinds every document has, and where all secrets are."""
    found = secrets.find_secrets(read(spark, folder, "documents").select("doc_id", "text")).drop("text")
    main = ("assign", "access", "hex")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = _joined(F.filter("secrets", lambda s: s["kind"].isin(*main)))
    return found.select(
        "doc_id", *map(number, main), F.sha2(base.cast("binary"), 256).alias("base_sha256"), _joined(F.col("secrets")).alias("spans")
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint next to that of a copy whose last quarter comes from the next document."""
    docs = read(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = sketches.with_next(sketches.add_sketch(docs, "text", "sketch"), ["text", "sketch"])
    docs = docs.withColumn("edited", sketches.replace_end(F.col("text"), F.col("next_text")))
    docs = sketches.add_sketch(docs, "edited", "edited_sketch")
    return docs.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        sha256("edited").alias("edited_sha256"),
        sketches.as_text(F.col("sketch")).alias("fingerprint"),
        sketches.as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        sketches.containment(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        sketches.containment(F.col("sketch"), F.coalesce("next_sketch", F.array().cast("array<bigint>"))).alias("near_next"),
    )


def documents_with_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text with surrogates for personal data, and how many places changed."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, surrogate_key(spark))
