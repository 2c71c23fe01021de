"""Jobs that run each operator on a full table in a data folder, called with (spark, data_dir).

``documents`` has ``doc_id``, ``text`` and ``lang``; ``pages`` has ``page_id``, ``url`` and
``html``; ``embeddings`` has ``vec_id`` and ``embedding``. When an operator's output is as large
as its input, the job returns checksums so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfit.llm import (
    bm25,
    bpe,
    capture_index,
    language,
    main_text,
    near_duplicates,
    packing,
    permutation_index,
    secret_scan,
    token_store,
    warc,
)
from tallyfit.llm.tokenizing import ID, pack_ids, get_tokenizer_path
from tallyfit.sources.tables import read_table
from tallyfit.sources.workspace import new_scratch_folder

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 1


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, returning counts by kind and spans as ``kind:start:end``."""

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    def count_secrets(kind: str) -> str:
        return f"bigint(size(filter(secrets, s -> s.kind = '{kind}'))) AS n_{kind}"

    docs = read_table(spark, data_dir, "documents")
    pattern_matches = f"filter(secrets, s -> s.kind != '{secret_scan.CRF_KIND}')"
    return secret_scan.scan(
        docs, secret_scan.fit_tagger(docs), whole_matches=True
    ).selectExpr(
        "doc_id",
        *(count_secrets(kind) for kind, _, _ in secret_scan.PATTERNS),
        f"sha2({format_spans(pattern_matches)}, 256) AS base_sha256",
        f"{format_spans('secrets')} AS spans",
        count_secrets(secret_scan.CRF_KIND),
    )


def find_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find five nearest neighbours for every 50th, excluding itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = permutation_index.build_index(vectors)
    return permutation_index.search(
        index, vectors.filter("vec_id % 50 = 0"), exclude_own_id=True
    )


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article text, removing menus, adverts, comments and markup."""
    pages = read_table(spark, data_dir, "pages")
    articles = main_text.extract(pages, main_text.fit_block_weights(pages))
    return articles.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and report checksums of its ids and its decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.round_trip(docs, get_tokenizer_path(WORD_TOKENIZER)).selectExpr(
        "doc_id",
        f"length(ids) DIV {ID.itemsize} AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit language profiles on an 80% training split and predict the language of every document."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out()
    )
    profiles = language.fit_profiles(docs.filter("NOT held_out"))
    return language.identify(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences and return the position of each chunk."""
    return pack_with_checksums(read_table(spark, data_dir, "documents")).drop("ids")


def store_tokens(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all documents' token ids to a token store and summarise the stored documents."""
    store = token_store.write_tokens(
        read_table(spark, data_dir, "documents"),
        folder or new_scratch_folder(spark, "token-store"),
        get_tokenizer_path(WORD_TOKENIZER),
        END_ID,
    )
    checksum = F.crc32(pack_ids(F.col("ids"))).alias("ids_crc32")
    return store.documents().select("doc_id", "start", "n_tokens", checksum)


def archive_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages as WARC archives, read them back, and list each URL's captures in order."""
    folder = folder or new_scratch_folder(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    index = capture_index.build_capture_index(
        warc.read_archives(spark, folder, payloads=False)
    )
    record_columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    return index.select(*record_columns, "position", "url_key", "capture_no", "changed")


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use every 20th document as a query and return its top ten BM25 matches in the corpus."""
    docs = read_table(spark, data_dir, "documents")
    return bm25.search(bm25.build_index(docs), docs.filter("doc_id % 20 = 0"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with word-bigram similarity of at least 0.8; flag one per group to keep."""
    docs = read_table(spark, data_dir, "documents")
    groups = near_duplicates.find_duplicate_groups(
        docs, near_duplicates.SimilarityConfig(shingle_words=2)
    )
    return groups.drop("n_rows")


def is_held_out() -> Column:
    """Flag the 20% of documents held out from language training. Null ids are always held out."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Run ``packing.pack`` with the byte-level tokenizer and add a checksum to each chunk."""
    chunks = packing.pack(docs, get_tokenizer_path(BYTE_TOKENIZER), END_ID)
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )
