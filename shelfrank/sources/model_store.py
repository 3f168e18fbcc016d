"""Model persistence: factors and product vectors as Parquet, plus a replaceable hash index."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators.candidates import CandidateSearch
from shelfrank.operators.factorization import FactorModel
from shelfrank.operators.hashing import HashIndex
from shelfrank.operators.neighbours import NeighbourSearch
from shelfrank.operators.vectors import normalise_vectors
from shelfrank.settings import SearchLimits
from shelfrank.sources import schemas
from shelfrank.sources.commits import CommitTable
from shelfrank.sources.shop import read_table
from shelfrank.workspace import DerivedTables, run_concurrently, scratch_scope


@dataclass(frozen=True)
class ModelStore:
    """Stores one model in a folder. Factors and vectors are write-once; the index can be replaced."""

    spark: SparkSession
    folder: str

    @property
    def paths(self) -> dict[str, str]:
        """Paths of the write-once tables, keyed by table name."""
        tables = ("user_factors", "product_factors", "product_vectors")
        return {name: f"{self.folder}/{name}.parquet" for name in tables}

    @property
    def layouts(self) -> DerivedTables:
        """Search tables (cells, buckets and length bands) for a catalogue that is too large to broadcast."""
        return DerivedTables(f"{self.folder}/search")

    def write_all(
        self,
        model: FactorModel,
        index: HashIndex,
        limits: SearchLimits = SearchLimits(),
    ) -> None:
        """Write the model, vectors and index, plus any search tables needed to avoid a full catalogue scan when serving."""
        run_concurrently(
            self.spark,
            lambda: self.write_model(model),
            lambda: self.write_vectors(normalise_vectors(model.products)),
            lambda: self.write_index(index),
        )
        if model.products.count() > limits.broadcast_rows:
            search_tables = replace(self.layouts, keep=True)
            with scratch_scope():
                CandidateSearch(
                    self.read_model().products, limits=limits, tables=search_tables
                )
                NeighbourSearch(
                    self.read_vectors(),
                    self.read_index(),
                    limits=limits,
                    tables=search_tables,
                )

    def write_model(self, model: FactorModel) -> None:
        def make_write_action(entity: str):
            factors = model.factors(f"{entity}_id").selectExpr(
                f"{entity}_id", "CAST(features AS ARRAY<FLOAT>)"
            )
            return lambda: factors.write.parquet(self.paths[f"{entity}_factors"])

        run_concurrently(
            self.spark, make_write_action("user"), make_write_action("product")
        )

    def read_model(self) -> FactorModel:
        users, products = (
            read_table(self.spark, self.folder, f"{entity}_factors")
            for entity in ("user", "product")
        )
        return FactorModel(users, products)

    def write_vectors(self, vectors: DataFrame) -> None:
        vectors.write.parquet(self.paths["product_vectors"])

    def read_vectors(self) -> DataFrame:
        return self.spark.read.schema(schemas.PRODUCT_VECTORS).parquet(
            self.paths["product_vectors"]
        )

    def write_index(self, index: HashIndex) -> None:
        """Atomically replace the stored index. Readers see the old or the new version, never a mix."""
        self._index_table().replace(index.to_table(self.spark))

    def read_index(self) -> HashIndex:
        table = self._index_table()
        if not table.history():
            raise FileNotFoundError(f"No hash index is stored in {self.folder}")
        return HashIndex.from_table(table.read())

    def _index_table(self) -> CommitTable:
        return CommitTable(self.spark, f"{self.folder}/hash_index", schemas.HASH_INDEX)
