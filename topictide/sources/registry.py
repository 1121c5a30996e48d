"""Append-only registry of topic models. A version becomes visible only once it is fully saved."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from topictide import schemas
from topictide.functions.text import ASCII_TOKEN
from topictide.operators.lookup import WordLookupTable
from topictide.sources.files import HadoopDirectory
from topictide.sources.stored import TransactionalTable, create_empty_dataframe
from topictide.topics.model import TopicModel, load_models
from topictide.topics.model_set import ModelSet

VERSIONS = "model_versions.parquet"
TERMS = "model_terms.parquet"
STOP_WORDS = "model_stop_words.parquet"
PUBLICATIONS = "publications"
CLAIMS = "claims"


class NoPublishedModelError(LookupError):
    """No model has been published yet."""


@dataclass(frozen=True, order=True)
class Publication:
    """Metadata for a published model version, ordered by publication time and then by version."""

    published_us: int
    version: int
    topic_count: int
    token_pattern: str
    iterations: int | None
    log_likelihood: float | None


class ModelRegistry:
    """A directory that stores each version's terms and stop words as Parquet, along with a publication log.

    Also includes versions that another tool has listed in a plain ``model_versions.parquet``, and those in the
    read-only ``inherited`` directory. New versions are numbered after all of these.
    """

    def __init__(self, spark: SparkSession, path: str, inherited: str | None = None):
        self.spark = spark
        self.folder = HadoopDirectory(spark, path)
        self._folders = [
            self.folder,
            *([HadoopDirectory(spark, inherited)] if inherited else []),
        ]
        self._logs = [
            TransactionalTable(spark, directory / PUBLICATIONS, schemas.MODEL_VERSIONS)
            for directory in self._folders
        ]
        self._current: TopicModel | None = None

    def published(self) -> DataFrame:
        """Return the versions table, excluding incomplete saves."""
        return self._versions().filter(F.col("published_at").isNotNull())

    def terms(self, versions: Sequence[int] | None = None) -> DataFrame:
        """Return the terms of the given versions, or of all published versions by default."""
        terms_df = self._table(TERMS, schemas.MODEL_TERMS, versions)
        return (
            terms_df.join(self.published(), "model_version", "left_semi")
            if versions is None
            else terms_df
        )

    def has_model(self) -> bool:
        return not self.published().isEmpty()

    def latest(self, limit: int) -> list[Publication]:
        """Return up to ``limit`` of the most recent publications, oldest first."""
        latest_df = (
            self.published()
            .orderBy(F.desc("published_at"), F.desc("model_version"))
            .limit(limit)
        )
        publications = self._publications(latest_df)
        if not publications:
            raise NoPublishedModelError(f"no model is published in {self.folder.path}")
        return publications

    def newest(self) -> Publication:
        return self.latest(1)[0]

    def publication(self, version: int) -> Publication:
        """Return the publication metadata for a version."""
        matches = self._publications(
            self.published().filter(F.col("model_version") == version)
        )
        if not matches:
            raise NoPublishedModelError(
                f"version {version} is not published in {self.folder.path}"
            )
        return matches[0]

    def version_for(self, cause: str) -> int | None:
        """Return the highest version published for ``cause``, if any."""
        return (
            self.published()
            .filter(F.col("cause") == cause)
            .agg(F.max("model_version"))
            .first()[0]
        )

    def in_force(self, from_us: int, to_us: int) -> list[Publication]:
        """Return the publications active at any point in a time range, oldest first.

        The first publication also covers all earlier times. Collects one small row per publication in the range.
        """
        published_us = F.unix_micros("published_at")
        start_expr = F.coalesce(
            F.max(F.when(published_us <= from_us, published_us)), F.min(published_us)
        )
        start_us = self.published().agg(start_expr).first()[0]
        if start_us is None:
            raise NoPublishedModelError(f"no model is published in {self.folder.path}")
        publications = self._publications(
            self.published().filter(
                published_us.between(start_us, max(start_us, to_us))
            )
        )
        return list(
            {
                publication.published_us: publication for publication in publications
            }.values()
        )

    def load(self, publication: Publication) -> TopicModel:
        """Load a published model with its own token pattern, stop words and vocabulary."""
        version = publication.version
        stop_words_df = self._table(STOP_WORDS, schemas.MODEL_STOP_WORDS, [version])
        return TopicModel(
            self.load_set([publication]),
            version,
            publication.token_pattern,
            WordLookupTable(stop_words_df.select("word")),
            publication.iterations,
            publication.log_likelihood,
        )

    def load_set(self, publications: Sequence[Publication]) -> ModelSet:
        """Load multiple published models for scoring in a single scan."""
        topic_counts = {
            publication.version: publication.topic_count for publication in publications
        }
        return load_models(self.terms(list(topic_counts)), topic_counts)

    def current(self) -> TopicModel:
        """Return the latest model. Its weights are cached until a new version is published."""
        publication = self.newest()
        if self._current is None or self._current.version != publication.version:
            previous, self._current = self._current, self.load(publication)
            if previous is not None:
                previous.models.release()
        return self._current

    def publish(self, model: TopicModel, cause: str | None = None) -> int:
        """Save a model as the next version and return its version number.

        ``cause`` identifies the triggering request, so that a restarted job can tell it was already handled.
        """
        max_version, latest_us = (
            self._versions()
            .agg(F.max("model_version"), F.unix_micros(F.max("published_at")))
            .first()
        )
        version = (max_version or 0) + 1
        while not self.folder.write_once(f"{CLAIMS}/{version}", cause or ""):
            version += 1

        self._add(TERMS, version, model.terms().drop("model_version"))
        if model.stop_words is not None:
            self._add(STOP_WORDS, version, model.stop_words.table.select("word"))
        publication_df = self.spark.range(0, 1, 1, 1).select(
            F.lit(version).alias("model_version"),
            F.greatest(
                F.current_timestamp(), F.timestamp_micros(F.lit(latest_us or 0))
            ).alias("published_at"),
            F.lit(model.topic_count).alias("topic_count"),
            F.lit(model.token_pattern).alias("token_pattern"),
            F.lit(model.iterations).alias("iterations"),
            F.lit(model.log_likelihood).alias("log_likelihood"),
            F.lit(cause).alias("cause"),
        )
        self._logs[0].append(publication_df)
        return version

    def _add(self, table: str, version: int, df: DataFrame) -> None:
        staging = self.folder.draft()
        df.write.parquet(staging.path)
        if not staging.publish(f"{table}/model_version={version}"):
            raise FileExistsError(
                f"version {version} already exists in {self.folder / table}"
            )

    def _versions(self) -> DataFrame:
        log_dfs = [log.read() for log in self._logs if log.manifest().folders]
        return reduce(
            DataFrame.unionByName,
            log_dfs,
            self._table(VERSIONS, schemas.MODEL_VERSIONS),
        )

    def _table(
        self, name: str, schema: str, versions: Sequence[int] | None = None
    ) -> DataFrame:
        """Union a Parquet table across registry directories. Passing ``versions`` avoids listing other partitions."""
        dfs = []
        for directory in self._folders:
            partitions = [
                path
                for version in versions or ()
                if directory.exists(path := f"{name}/model_version={version}")
            ]
            reader = self.spark.read.schema(schema)
            if partitions:
                dfs.append(
                    reader.option("basePath", directory / name).parquet(
                        *[directory / path for path in partitions]
                    )
                )
            elif directory.exists(name):
                dfs.append(reader.parquet(directory / name))
        df = (
            reduce(DataFrame.unionByName, dfs)
            if dfs
            else create_empty_dataframe(self.spark, StructType.fromDDL(schema))
        )
        return (
            df
            if versions is None
            else df.filter(F.col("model_version").isin(list(versions)))
        )

    @staticmethod
    def _publications(versions_df: DataFrame) -> list[Publication]:
        metadata_df = versions_df.select(
            F.unix_micros("published_at"),
            "model_version",
            "topic_count",
            F.coalesce("token_pattern", F.lit(ASCII_TOKEN)),
            "iterations",
            "log_likelihood",
        )
        return sorted(Publication(*row) for row in metadata_df.collect())
