"""Queries that run each operator on a full table in a data folder and reduce its output to digests.

Digests make results cheap to store and to compare across runs. Where a result can be expressed in
SQL, the equivalent DuckDB query is defined next to the Spark query.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from sluice.llm import byte_bpe, quality, token_shards, toxicity, warc
from sluice.llm.chats import format_chats
from sluice.llm.decontamination import find_contamination
from sluice.llm.frames import text_or_empty
from sluice.llm.jaccard import similarity_join
from sluice.llm.pretokens import resolve_tokenizer_path
from sluice.llm.substrings import remove_repeated_substrings
from sluice.llm.token_counts import WordBpe, count_tokens
from sluice.plans.scratch import create_scratch_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_multilingual_vocabulary() -> byte_bpe.Vocabulary:
    return byte_bpe.Vocabulary.load(
        resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken")
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _array_sha256(array_col: Column) -> Column:
    return sha2(array_join(array_col, ","), 256)


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document with byte-level BPE."""
    encoded = byte_bpe.encode(
        _read_texts(spark, sf_dir), load_multilingual_vocabulary(), round_trip=True
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        _array_sha256(col("ids").cast("array<string>")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read them back and build a page index."""
    folder = f"{create_scratch_folder(spark)}/archives"
    warc.write_archives(
        warc.pages_to_chunks(read_table(spark, sf_dir, "pages")), folder
    )
    return warc.build_page_index(warc.read_archives(spark, folder)).drop("url")


WARC_ROUND_TRIP_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
grouped AS (
    SELECT *, max(page_id) OVER (PARTITION BY payload) AS newest,
        strlen(payload) >= 1000 AND page_id IS DISTINCT FROM newest AS is_revisit
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(is_revisit, 'revisit', 'response') AS record_type, if(is_revisit, newest, NULL) AS refers_to
FROM grouped
"""


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count tokens per document and flag documents that exceed a 2,048-token context."""
    tokenizer = WordBpe.load(resolve_tokenizer_path("word_bpe_49k.json"))
    return count_tokens(_read_texts(spark, sf_dir), tokenizer, limit=2048).drop("text")


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the word 10-grams that each document shares with the benchmark."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    sorted_item_ids = sort_array(col("item_ids").cast("array<string>"))
    return find_contamination(_read_texts(spark, sf_dir), benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        _array_sha256(sorted_item_ids).alias("items_sha256"),
        "contaminated",
    )


_LOWER_ASCII_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_PLAIN_WORDS_SQL = (
    rf"regexp_extract_all({_LOWER_ASCII_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_WORD_SQL = r"'[^\x20\x09-\x0D]+'"
_NUMBERED_SQL = (
    "numbered AS MATERIALIZED (SELECT row_number() OVER () AS doc, * FROM documents)"
)

BENCHMARK_OVERLAP_SQL = f"""
WITH {_NUMBERED_SQL},
docs AS (SELECT doc, doc_id, {_PLAIN_WORDS_SQL} AS words FROM numbered),
items AS (SELECT item_id, {_PLAIN_WORDS_SQL} AS words, least(len(words), 10) AS n FROM benchmark),
ngrams AS (
    SELECT item_id, unnest([words[i:i + n - 1] FOR i IN range(1, len(words) - n + 2)]) AS ngram
    FROM items WHERE n > 0
),
windows AS (
    SELECT doc, n, unnest(range(1, len(words) - n + 2)) AS start,
        unnest([words[i:i + n - 1] FOR i IN range(1, len(words) - n + 2)]) AS ngram
    FROM docs, (SELECT DISTINCT n FROM items WHERE n > 0)
),
hits AS (
    SELECT doc, count(DISTINCT word) AS n_hit,
        list_sort(list_distinct(list(item_id::VARCHAR))) AS ids
    FROM (SELECT *, unnest(range(start, start + n)) AS word FROM windows JOIN ngrams USING (ngram))
    GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
    hits.doc IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits ON docs.doc = hits.doc
"""


def quality_assessment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assess quality using per-document rules and per-source boilerplate line detection."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "source")
    return quality.assess_quality(docs).drop("text", "source", "clean_text")


QUALITY_VERDICTS_SQL = f"""
WITH {_NUMBERED_SQL},
docs AS (
    SELECT doc, doc_id, source, text, count(DISTINCT [text]) OVER (PARTITION BY source) AS of_host,
        regexp_extract_all(coalesce(text, ''), {_WORD_SQL}) AS words,
        [l FOR l IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(l, {_WORD_SQL})]
            AS lines
    FROM numbered
),
windows AS (
    SELECT doc, unnest(range(1, len(words) - 3)) AS start,
        unnest([words[i:i + 4] FOR i IN range(1, len(words) - 3)]) AS ngram
    FROM docs
),
twice AS (SELECT doc, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc, ngram) > 1),
repeats AS (
    SELECT doc, count(DISTINCT word) AS covered
    FROM (SELECT doc, unnest(range(start, start + 5)) AS word FROM twice) GROUP BY doc
),
evened AS (
    SELECT doc, source, md5(text) AS body, of_host, len(words) AS n_all, unnest([
        regexp_extract_all(regexp_replace(lower(l), '[0-9]+', '0', 'g'), {_WORD_SQL}) FOR l IN lines
    ]) AS line
    FROM docs
),
counted AS (SELECT *, count(DISTINCT body) OVER (PARTITION BY source, line) AS texts FROM evened),
frequent AS (
    SELECT *, 100 * texts > of_host AS by_share,
        n_all - sum(len(line)) OVER (PARTITION BY doc) AS n_own,
        sum(if(by_share, 0, len(line))) OVER (PARTITION BY doc) - len(line) AS n_others
    FROM counted WHERE texts > 5 AND (by_share OR texts > 100)
),
going AS (
    SELECT doc, line FROM frequent
    QUALIFY by_share OR count(DISTINCT body)
        FILTER (n_own >= greatest(10, n_all / 5) AND n_own > n_others)
        OVER (PARTITION BY source, line) > 100
),
removed AS (SELECT doc, count(*) AS gone_lines, sum(len(line)) AS gone FROM going GROUP BY doc)
SELECT doc_id, len(words) AS n_words,
    length(coalesce(array_to_string(words, ''), '')) AS word_chars,
    len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    NOT base_failed AND n_words - coalesce(gone, 0) >= greatest(10, n_words / 5) AS kept,
    coalesce(gone_lines, 0) AS n_removed_lines, coalesce(gone, 0)::BIGINT AS n_removed_words
FROM docs LEFT JOIN repeats USING (doc) LEFT JOIN removed USING (doc)
"""


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out the labels of 25% of IDs for evaluation."""
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))
    docs = _read_texts(spark, sf_dir)
    classifier = toxicity.train(
        docs, read_table(spark, sf_dir, "labels").where(~is_held_out)
    )
    predicted = (col("score") >= 0.3).cast("int")
    return toxicity.score(docs, classifier).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def formatted_chats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format each conversation that is not a strict prefix of another."""
    return format_chats(read_table(spark, sf_dir, "conversations"))


MAXIMAL_CHATS_SQL = """
WITH turns AS (
    SELECT DISTINCT conv_id, turn, '<|im_start|>' || coalesce(role, '') || chr(10) AS opening,
        coalesce(text, '') || '<|im_end|>' || chr(10) AS body,
        (role = 'assistant') IS TRUE AS is_trained,
        md5(md5(coalesce(role, '')) || coalesce(text, '')) AS content
    FROM conversations
),
prefixes AS (
    SELECT *, list(opening || body) OVER so_far AS said, lead(true) OVER so_far AS goes_on,
        sum(length(opening || body)) OVER so_far::BIGINT AS stop
    FROM turns WINDOW so_far AS (PARTITION BY conv_id ORDER BY turn NULLS FIRST, content)
),
maximal AS (
    SELECT said, min(conv_id) AS conv_id, count(*) AS n_copies FROM prefixes
    GROUP BY said HAVING count(goes_on) = 0
),
spans AS (
    SELECT conv_id AS id, list({'start': stop - length(body), 'end': stop} ORDER BY stop) AS trained
    FROM prefixes WHERE is_trained GROUP BY conv_id
)
SELECT conv_id, 0::BIGINT AS part, len(said) AS n_turns, n_copies,
    array_to_string(said, '') AS text, coalesce(trained, []) AS trained_spans
FROM maximal LEFT JOIN spans ON conv_id IS NOT DISTINCT FROM id
"""


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove every 35-word sequence that occurs more than once in the corpus."""
    normalised = trim(
        regexp_replace(text_or_empty(), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeated_substrings(_read_texts(spark, sf_dir), window=35).select(
        "doc_id", "n_words", "n_removed", sha2(normalised, 256).alias("kept_sha256")
    )


REPEATED_PASSAGES_SQL = f"""
WITH {_NUMBERED_SQL},
docs AS (SELECT *, regexp_extract_all(coalesce(text, ''), {_WORD_SQL}) AS w FROM numbered),
words AS (
    SELECT doc, unnest(w) AS word, unnest(range(len(w))) AS place,
        unnest([array_to_string(w[i:i + 34], ' ') FOR i IN range(1, len(w) - 33)]) AS ngram
    FROM docs
),
counted AS (SELECT *, count(ngram) OVER (PARTITION BY ngram) > 1 AS repeats FROM words),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc ORDER BY place ROWS 34 PRECEDING) AS gone
    FROM counted
),
kept AS (
    SELECT doc, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS text
    FROM covered WHERE NOT gone GROUP BY doc
)
SELECT doc_id, len(w) AS n_words, len(w) - coalesce(n, 0) AS n_removed,
    sha256(coalesce(kept.text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc)
"""


def jaccard_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents by Jaccard similarity >= 0.9 on 3-word shingles and count their links."""
    return similarity_join(_read_texts(spark, sf_dir), shingle_words=3, threshold=0.9)


JACCARD_COMPONENTS_SQL = f"""
WITH RECURSIVE {_NUMBERED_SQL},
docs AS (SELECT *, regexp_extract_all({_LOWER_ASCII_SQL}, {_WORD_SQL}) AS w FROM numbered),
sets AS (
    SELECT doc, doc_id, list_distinct(
        [array_to_string(w[i:i + 2], ' ') FOR i IN range(1, greatest(len(w) - 1, 2)) IF len(w) > 0]
    ) AS shingles
    FROM docs
),
members AS (SELECT doc, len(shingles) AS n, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc AS one, b.doc AS other FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc, b.doc, a.n, b.n HAVING 100 * count(*) >= 90 * (a.n + b.n - count(*))
),
degrees AS (SELECT one AS doc, count(*) AS degree FROM links WHERE one != other GROUP BY one),
reach(doc, reached) AS (
    SELECT doc, doc FROM sets UNION SELECT doc, other FROM reach JOIN links ON reached = one
)
SELECT sets.doc_id, len(shingles) AS n_shingles, min(far.doc_id) AS component_id,
    count(*) AS component_size, coalesce(any_value(degree), 0) AS n_links
FROM sets JOIN reach USING (doc) LEFT JOIN degrees USING (doc)
    JOIN numbered far ON far.doc = reached
GROUP BY sets.doc, sets.doc_id, n_shingles
"""


def token_shard_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each document's token IDs to compressed shards, then decode and index them."""
    folder = f"{create_scratch_folder(spark)}/shards"
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")
    token_shards.write_shards(
        _read_texts(spark, sf_dir), folder, tokenizer_path, end_id=2
    )
    return token_shards.read_shards(spark, folder, with_ids=False)
