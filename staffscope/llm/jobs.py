"""The training-data jobs: each reads one table of a folder and returns its full result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffscope.llm import byte_tokens, digest_index, dialogue_repair, languages, license_scan, ngram_join, packing, prefix_counts, prefix_trie, private_data, tokens, toxicity, url_models, vector_forest
from staffscope.llm.running_digests import joined_digests
from staffscope.session import run_folder
from staffscope.sources.tables import read_table

#: The word-level tokenizer of the token jobs, and the byte-level one of packing with its special token.
WORD_TOKENIZER, BYTE_RANKS, BYTE_SPECIAL = "word_bpe_49k.json", "byte_bpe_50k.tiktoken", {"<|endoftext|>": 50256}
#: Longest sequence of the model that is trained.
CONTEXT = 2048
#: Score from which a document counts as toxic.
TOXIC = 0.7
#: Languages that the corpus is meant to hold.
LANGUAGES = ["en", "de", "fr", "es"]
#: Rows of a table for each bucket of the digest index, about 64 MB of digests.
BUCKET_ROWS = 1_000_000

URL_RULES = [
    url_models.Rule("allow", "org", "/"),
    url_models.Rule("block", "example.org", "/es/"),
    url_models.Rule("block", "example.org", "/en/1"),
    url_models.Rule("allow", "com", "/fr/"),
    url_models.Rule("block", "com", "/de/"),
]


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to, to compare tokenizer versions."""
    spec = tokens.tokenizer_file(WORD_TOKENIZER)
    encoded = tokens.encode_texts(read_table(spark, data_dir, "documents"), spec)
    return tokens.decode_tokens(encoded, spec).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(tokens.ids_text("ids"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document, and how much of it fits into one training sequence."""
    table = prefix_counts.prefix_counts(read_table(spark, data_dir, "documents"), tokens.tokenizer_file(WORD_TOKENIZER))
    total = prefix_counts.total_tokens()
    return table.select("doc_id", "n_bytes", total.alias("n_tokens"), (total > CONTEXT).alias("over_limit"), prefix_counts.chars_within(CONTEXT).alias("fitting_chars"))


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences of the corpus: where each piece of each document lies."""
    return packed(read_table(spark, data_dir, "documents"))


def packed(docs: DataFrame) -> DataFrame:
    """Pack documents, keeping a checksum of each piece's token ids."""
    encode = byte_tokens.rank_file(BYTE_RANKS, BYTE_SPECIAL)
    found = packing.pack_documents(docs, encode, CONTEXT, keep={"ids_crc32": F.crc32("ids")})
    return found.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def index_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have the same text, and which one of them stays."""
    return deduplicated(read_table(spark, data_dir, "documents"))


def deduplicated(docs: DataFrame) -> DataFrame:
    """Deduplicate against a new index."""
    spark = docs.sparkSession
    buckets = max(8, docs.count() // BUCKET_ROWS)
    index = digest_index.DigestIndex(spark, run_folder(spark, "digest_index"), buckets, docs.schema["doc_id"].dataType.simpleString())
    return digest_index.deduplicate(docs, index)


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages may be used, judged by their URL."""
    return url_models.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: five-word n-grams with a Jaccard similarity of 0.8 or more."""
    return ngram_join.near_duplicates(read_table(spark, data_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings: equal labels and a cosine of 0.93 or more."""
    return vector_forest.near_vectors(read_table(spark, data_dir, "embeddings"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out to measure the scores."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.fit(docs, read_table(spark, data_dir, "labels"), ~held_out)
    scored = toxicity.score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, and whether it is clear enough to keep the document."""
    found = languages.identify(read_table(spark, data_dir, "documents"), LANGUAGES)
    return found.select("doc.doc_id", "language", "probability", F.col("clear").alias("kept"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data: by pattern, and by terms that reveal a person."""
    found = private_data.with_spans(read_table(spark, data_dir, "documents"))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = map(count, private_data.KINDS[:4])
    base = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select("doc.doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licenses every document names or quotes, and where it names them."""
    found = license_scan.with_licenses(read_table(spark, data_dir, "documents"))
    phrases = F.filter("found", lambda m: m["phrase"])
    starts = F.transform(phrases, lambda m: m["start"])

    def labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    return found.select(
        "doc.doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda m: m["containment"])), F.lit(0.0)).alias("score"),
    )


def trie_report(turns: DataFrame, conversations: DataFrame | None = None, shard_size: int = prefix_trie.SHARD_CONVERSATIONS) -> DataFrame:
    """The prefix trie of conversations: how many share each opening, and what storing it once saves."""
    nodes, ends = prefix_trie.build_trie(turns, conversations, shard_size)
    return nodes.join(prefix_trie.end_digests(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_chars").alias("saved_tokens"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What is wrong with each of `conversations`, the cheapest repair of its `turns`, and a digest of the result."""
    report, repaired = dialogue_repair.repair_structure(turns)
    lines = joined_digests(repaired.select("conv_id", F.concat("role", F.lit(":"), "text").alias("line")), "\n")
    numbers = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return conversations.select("conv_id").distinct().join(report, "conv_id", "left").join(lines, "conv_id", "left").select(
        "conv_id", *numbers, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    )
