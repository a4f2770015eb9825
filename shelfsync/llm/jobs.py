"""The operators applied to the tables of a folder, each as ``fn(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsync.llm import (collocations, edits, jaccard, licences, neighbours, packing, patterns, personal, pieces, quality, urls,
                           webpages, whitening)
from shelfsync.llm.tokens import tokenizer_path

URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
#: Words in a host's name that label its URLs as unwanted when the URL filter is trained.
UNWANTED_HOSTS = r"adult|casino|bets|pills|spam|poker|porn|viagra"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def pack_all_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_path())


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest of all embeddings for every fiftieth one."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest_vectors(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def encode_document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode all documents with a SentencePiece model."""
    return pieces.encode_pieces(_table(spark, folder, "documents"), tokenizer_path("piece_bpe_32k.model"))


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL; hosts with tell-tale names are the training labels."""
    pages = _table(spark, folder, "pages")
    labelled = pages.select("url", urls.split_url()[0].rlike(UNWANTED_HOSTS).alias("blocked"))
    return urls.judge_urls(pages, labelled, URL_RULES)


def find_document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents."""
    return personal.find_personal_data(_table(spark, folder, "documents"))


def judge_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality statistics and verdict for all documents."""
    return quality.judge_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def group_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of all documents that share three quarters of their five-word shingles."""
    return jaccard.similar_documents(_table(spark, folder, "documents"))


def count_edited_tokens(documents: DataFrame) -> DataFrame:
    """Token counts of documents before and after their ``edits``."""
    path = tokenizer_path()
    return edits.count_edited(edits.index_tokens(documents, path), path)


def find_document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents."""
    return licences.find_licences(_table(spark, folder, "documents"))


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all web pages."""
    return webpages.extract_main_text(_table(spark, folder, "pages"))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on their eight leading principal components, whitened."""
    return whitening.whiten(_table(spark, folder, "embeddings"))


def mine_document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest collocations of two or three words in each language of the documents."""
    return collocations.collocations(_table(spark, folder, "documents"))


def pack_documents_by_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents, uncut where they fit, into few sequences of 2048 tokens."""
    return patterns.pack_whole_documents(_table(spark, folder, "documents"), tokenizer_path())
