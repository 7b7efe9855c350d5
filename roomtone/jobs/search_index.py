"""A search index of documents keyed by ID, backed by a server or a folder."""

import re
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from roomtone.functions import wire
from roomtone.operators.merging import cached, upsert
from roomtone.sources.endpoints import Sink
from roomtone.sources.store import BUCKETS, LoadId, Table

# Names that are valid both for an Elasticsearch index and for a folder.
_INDEX_NAME_PATTERN = re.compile(r"[a-z0-9][a-z0-9._-]{0,254}")
_HOST_PATTERN = re.compile(r"\w[\w.-]*|\[[0-9A-Fa-f:]+\]", re.ASCII)


@dataclass(frozen=True)
class SearchIndex:
    """The index ``name`` at ``host`` and ``port``. Settings are validated without connecting.

    If ``folder`` is set, documents are stored as JSON in a table there instead of on the server.
    """

    name: str
    id_column: str = "msg_id"
    host: str = "localhost"
    port: int = 9200
    folder: str | None = None

    def __post_init__(self) -> None:
        if not _INDEX_NAME_PATTERN.fullmatch(self.name):
            raise ValueError(
                f"the index name {self.name!r} must match {_INDEX_NAME_PATTERN.pattern}"
            )
        if not _HOST_PATTERN.fullmatch(self.host):
            raise ValueError(f"the host {self.host!r} must be a bare name or address")
        if not 0 < self.port < 2**16:
            raise ValueError(f"the port {self.port} must be from 1 to 65535")
        if not self.id_column:
            raise ValueError("the id column must be named")

    def require_id(self, columns: Sequence[str]) -> None:
        """Raise ValueError if the ID column is missing from ``columns``."""
        if self.id_column not in columns:
            raise ValueError(
                f"the id column {self.id_column} is not among {', '.join(columns)}"
            )

    def connector(self) -> Sink:
        """Return the Elasticsearch sink for this index."""
        options = {"es.port": str(self.port), "es.mapping.id": self.id_column}
        return Sink.search_index(self.host, self.name, **options)

    def put(self, df: DataFrame, load_id: LoadId, *, unique_ids: bool = False) -> None:
        """Upsert each row as a document by ID, keeping an arbitrary row for duplicate IDs.

        Set ``unique_ids`` if the IDs are known to be unique, to skip the deduplication shuffle.
        """
        self.require_id(df.columns)
        deduplicated = df if unique_ids else df.dropDuplicates([self.id_column])
        if self.folder is None:
            self.connector().append(deduplicated, load_id)
            return
        doc_id = col(self.id_column).cast("string")
        documents = deduplicated.select(
            doc_id.alias("doc_id"),
            wire.encode(df.columns).alias("document"),
            pmod(xxhash64(doc_id), lit(BUCKETS)).cast("int").alias("bucket"),
        )
        table = self._stand_in(df.sparkSession)
        # Skip caching on the first load: with nothing to compare against, it reads documents once.
        with cached(documents) if table.exists() else nullcontext():
            upsert(table, documents, ["doc_id"], mutable=["document"])

    def documents(self, spark: SparkSession) -> DataFrame:
        """Read the folder-backed index as ``index_name``, ``doc_id`` and JSON ``document``."""
        stored = self._stand_in(spark).read()
        return stored.select(lit(self.name).alias("index_name"), "doc_id", "document")

    def _stand_in(self, spark: SparkSession) -> Table:
        if self.folder is None:
            raise ValueError(
                f"the index {self.name} is on a server, and has no folder to read"
            )
        schema = "doc_id string, document string, bucket int"
        return Table(spark, f"{self.folder}/{self.name}", "bucket", schema)
