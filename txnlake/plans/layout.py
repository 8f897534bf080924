"""Where a lake keeps its tables, checkpoints and models.

A lasting lake serves many runs. Its streaming tables only grow. Every refresh
of the batch tables writes a new *load*, a folder of its own, and then commits
it: until then readers see the load before, and nothing is deleted. Rows merged
into the fact belong to a load too, because they carry the keys of its
dimensions.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from txnlake.session import new_run_dir, prepare_session
from txnlake.sources.tables import append_table, read_if_present

log = logging.getLogger("txnlake")

#: The session setting that names the lasting lake's folder.
LAKE_SETTING = "txnlake.lake"
_LOADS = "load string, committed_at timestamp"


@dataclass(frozen=True)
class LakePaths:
    """Table and checkpoint folders under one lake root; batch tables are those of ``load``, if given."""

    root: str
    load: str | None = None

    def _p(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    def _batch(self, *parts: str) -> str:
        return self._p("loads", self.load, *parts) if self.load else self._p(*parts)

    @property
    def loads(self) -> str:
        """The loads that were committed, newest last."""
        return self._p("committed_loads")

    def next_load(self) -> LakePaths:
        """The same lake with fresh folders for its batch tables."""
        return replace(self, load=f"load-{uuid.uuid4().hex[:12]}")

    @property
    def bronze(self) -> str:
        return self._batch("processed", "bronze", "transactions")

    @property
    def silver(self) -> str:
        return self._batch("processed", "silver", "transactions")

    @property
    def stream_bronze(self) -> str:
        return self._p("processed", "bronze_streaming", "transactions")

    @property
    def stream_silver(self) -> str:
        return self._p("processed", "silver_streaming", "transactions")

    @property
    def stream_silver_strict(self) -> str:
        return self._p("processed", "silver_streaming_strict", "transactions")

    @property
    def quarantine(self) -> str:
        return self._p("processed", "quarantine", "envelopes")

    @property
    def classified(self) -> str:
        """Envelopes with the reason to set them aside, if any."""
        return self._p("processed", "classified", "envelopes")

    @property
    def repaired(self) -> str:
        """Rows of the event feed whose mistyped numbers were recovered."""
        return self._p("processed", "repaired_streaming", "transactions")

    @property
    def rescued_fields(self) -> str:
        """Fields of event bodies that streaming bronze has no column for."""
        return self._p("processed", "rescued_streaming", "fields")

    @property
    def landing(self) -> str:
        return self._p("raw", "envelopes")

    def checkpoint(self, query: str) -> str:
        return self._p("processed", "checkpoints", query)

    @property
    def merge_checkpoint(self) -> str:
        """Progress of the merge stream. A new load starts over, so that it gets all streamed rows again."""
        return self._batch("processed", "checkpoints", "fact_merge")

    def gold(self, table: str) -> str:
        return self._batch("curated", "gold", table)

    @property
    def dim_customer(self) -> str:
        return self.gold("dim_customer")

    @property
    def dim_merchant(self) -> str:
        return self.gold("dim_merchant")

    @property
    def dim_date(self) -> str:
        return self.gold("dim_date")

    @property
    def fact(self) -> str:
        return self.gold("fact_transaction")

    @property
    def fact_increments(self) -> str:
        """Rows merged into the fact after its batch load, one partition per merge run."""
        return self.gold("fact_transaction_merged")

    @property
    def delivered(self) -> str:
        """The last version of each transaction in a history delivery, one partition per delivery."""
        return self._batch("processed", "silver_deliveries", "transactions")

    @property
    def fact_versions(self) -> str:
        """Fact rows of every history delivery; the newest version of a transaction counts."""
        return self.gold("fact_transaction_versions")

    def audit(self, name: str) -> str:
        return self._batch("curated", "audit", name)

    def model(self, name: str) -> str:
        return self._p("models", name)

    def output(self, name: str) -> str:
        return self._p("curated", "reports", name)


def new_lake(spark: SparkSession, job: str) -> LakePaths:
    """A fresh lake root for one run of ``job`` under the shared folder."""
    prepare_session(spark)
    paths = LakePaths(new_run_dir(spark, job))
    log.info("%s writes under %s", job, paths.root)
    return paths


def open_lake(spark: SparkSession, root: str) -> LakePaths:
    """The lasting lake at ``root`` with the tables of its newest committed load, if it has one."""
    prepare_session(spark)
    loads = read_if_present(spark, LakePaths(root).loads, _LOADS)
    newest = loads and loads.orderBy(F.desc("committed_at"), F.desc("load")).first()
    return LakePaths(root, newest.load if newest else None)


def commit_load(spark: SparkSession, lake: LakePaths) -> None:
    """Make the batch tables of ``lake`` those that readers of the lasting lake see."""
    row = spark.createDataFrame([(lake.load,)], "load string").withColumn("committed_at", F.current_timestamp())
    append_table(row.coalesce(1), lake.loads)
    log.info("committed %s of %s", lake.load, lake.root)


def job_lake(spark: SparkSession, job: str) -> LakePaths:
    """The lasting lake that the session names in ``txnlake.lake``, else a fresh one for this run."""
    named = spark.conf.get(LAKE_SETTING, None)
    return open_lake(spark, named) if named else new_lake(spark, job)


def published_lake(spark: SparkSession, job: str) -> LakePaths:
    """Where merges into a published gold star keep what they add; lasting if the session names a lake."""
    return LakePaths(f"{job_lake(spark, job).root.rstrip('/')}/published")
