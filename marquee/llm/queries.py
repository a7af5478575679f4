"""The corpus operators applied to whole tables, each as (spark, tables folder) -> DataFrame."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (
    digest_index, language_id, licenses, main_text, packing, piece_dropout, quality, shingle_join, sorted_lists, vector_links, warc,
    web_archive, whitening)
from marquee.llm.vector_columns import finite
from marquee.session import fresh_output_dir
from marquee.sources.tables import read_table


#: A bucket of the digest index then holds under 200 MB for a thousand million texts.
INDEX_BUCKETS = 256


def _fold(parts: int) -> Column:
    """The fold of a document: a checksum of its id, so that it never moves."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def text_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labels."""
    docs = read_table(spark, tables, "documents")
    model = quality.fit_quality_model(docs, read_table(spark, tables, "labels").where(_fold(4) != 2))
    return (docs.select("doc_id", (_fold(4) == 2).alias("held_out"), quality.quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))


def text_language(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from two thirds of those with a known one."""
    docs = read_table(spark, tables, "documents")
    model = language_id.fit_language_model(docs.where(_fold(3) != 1))
    return (docs.select("doc_id", (_fold(3) == 1).alias("held_out"),
                        language_id.detect_language(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.score").alias("score"),
                    F.col("found.accepted").alias("accepted")))


def license_statements(spark: SparkSession, tables: str) -> DataFrame:
    """License phrases and near matches of license sentences in every document."""
    found = licenses.find_licenses(read_table(spark, tables, "documents"))
    return found.withColumnsRenamed({"n_phrases": "n_base", "phrase_labels": "base_labels"})


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Every document packed into training sequences: its subword pieces and an end mark."""
    docs = read_table(spark, tables, "documents")
    return packing.pack_documents(docs, piece_dropout.count_pieces(F.col("text"), piece_dropout.default_model_path()) + 1)


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Classes of documents that share at least 80% of their five-word shingles."""
    return shingle_join.similar_text_classes(read_table(spark, tables, "documents"))


def page_text(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.main_text(read_table(spark, tables, "pages"))


def varied_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Every document as subword pieces under merge dropout, and whether they decode to its text."""
    model = piece_dropout.default_model_path()
    docs = read_table(spark, tables, "documents")
    pieces = docs.select("doc_id", "text", piece_dropout.encode_pieces(F.col("text"), F.xxhash64("doc_id"), model).alias("pieces"))
    return pieces.select("doc_id", "pieces", F.size("pieces").alias("n_pieces"),
                         (piece_dropout.decode_pieces(F.col("pieces"), model) == F.col("text")).alias("lossless"))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Every web page written to WARC archives and read back: payload length, digest, and what it repeats."""
    warc.register(spark)
    folder = fresh_output_dir(spark, "archives")
    web_archive.archive_records(read_table(spark, tables, "pages")).write.format("warc").mode("append").save(folder)
    # Revisits have no payload of their own, so payloads are decoded for responses only.
    responses = spark.read.format("warc").load(folder).where(F.col("record_type") == "response")
    revisits = (spark.read.format("warc").schema("record_id string, record_type string, refers_to string, payload_digest string, payload_bytes long")
                .load(folder).where(F.col("record_type") == "revisit"))
    found = responses.select("record_id", F.octet_length("payload").cast("long").alias("payload_bytes"),
                             F.sha1("payload").alias("payload_digest"), "record_type", "refers_to").unionByName(revisits)
    return found.select(F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                        F.col("refers_to").cast("long").alias("refers_to"))


def similar_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Classes of embeddings of one label with a cosine of at least 0.93."""
    return vector_links.similar_vectors(read_table(spark, tables, "embeddings"))


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The five largest inner products of every fiftieth embedding with all others, in whole 256ths."""
    rows = read_table(spark, tables, "embeddings").where(finite(F.col("embedding")))
    rows = rows.select("vec_id", F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("vector"))
    found = sorted_lists.top_inner_products(rows.where(F.col("vec_id") % 50 == 0), rows, "vec_id", "vector", k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The documents added to an index of digests in two deliveries, lower ids first, and what each repeats."""
    docs = read_table(spark, tables, "documents")
    table = f"text_digests_{uuid.uuid4().hex}"
    digest_index.open_index(spark, table, fresh_output_dir(spark, "text-digests"), INDEX_BUCKETS)
    middle = docs.agg(F.floor((F.min("doc_id") + F.max("doc_id")) / 2)).first()[0]
    early = F.coalesce(F.col("doc_id") <= middle, F.lit(False))
    rows = digest_index.add_documents(docs.where(early), table, INDEX_BUCKETS)
    rows = rows.unionByName(digest_index.add_documents(docs.where(~early), table, INDEX_BUCKETS))
    return digest_index.duplicate_groups(rows, table).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding in 64ths along up to 16 whitened components.

    Embeddings of another length than most take no part. There are no rows if
    all embeddings are equal.
    """
    rows = read_table(spark, tables, "embeddings").where(finite(F.col("embedding")))
    rows = rows.select("vec_id", F.transform("embedding", lambda c: F.floor(64 * c.cast("double")) + 1_000_000).alias("x"))
    length = rows.groupBy(F.size("x").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    rows = rows.where(F.size("x") == (length["n"] if length else 0))
    fitted = whitening.fit_whitening(rows)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if fitted is None:
        return spark.createDataFrame([], schema)
    found = whitening.whiten(rows, fitted, "vec_id").select("vec_id", "deviation", F.posexplode("whitened").alias("i", "whitened"))
    explained = F.array(*map(F.lit, fitted.explained))
    return found.select("vec_id", (F.col("i") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"),
                        F.col("deviation").cast("long").alias("deviation"), "whitened", explained[F.col("i")].alias("explained"),
                        F.lit(fitted.identity_error).alias("identity_error"))
