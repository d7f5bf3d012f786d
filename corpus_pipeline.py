"""From raw documents to token counts: the stages of a training corpus.

    toxicity         documents scored as toxic go
    exact copies     of equal texts one stays
    near duplicates  of each group of similar fingerprints one stays
    mixing           sources are repeated or thinned to their target shares
    tokens           every text is encoded and decoded again

Each stage takes (spark, docs, sf_dir) and returns a table; ``run`` writes it to
the shared checkpoint folder and hands the next stage what it reads back.

All stages take NULLs in any column, texts of any length and repeated rows, and an empty table gives an
empty one. A NULL text is an empty text: it is never toxic, equals other empty texts, has no words to mix, and so
leaves the corpus in the mixing stage at the latest. Other columns, whatever their names, stay as they are
up to the last stage, which returns counts and digests by doc_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm import bpe, exact_dedup, mixing, simhash, toxicity
from tripwise.llm.staging import staged
from tripwise.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep texts that score below the toxicity threshold, learning from the labels beside the documents."""
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.with_toxicity(docs, model).filter(F.col("score") < toxicity.THRESHOLD).select("doc.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of equal texts."""
    return exact_dedup.mark_copies(docs, keep="largest").filter("kept").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar fingerprints."""
    return simhash.keep_one_per_group(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target shares, in scheduled order."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token counts and digests of every text."""
    return bpe.token_digests(docs, bpe.load_tokenizer(spark))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
