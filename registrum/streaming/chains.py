"""Search chains decided as pages land, in any order.

Each search keeps a slim fact of every page that has landed. A page that lands before
the ones in front of it waits in that state; once they are there and lead on to it, it
is kept. Work follows the pages that change, not the length of the search.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from ..sources.chain import chain_steps, page_facts
from ..sources.pages import CHAIN_KEY
from . import DEFAULT_FILES_PER_TRIGGER
from .commits import BatchCommitLog
from .pages import _run, landed_stream

DECISIONS = StructType([StructField("page_id", LongType()), StructField("kept", BooleanType())])
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class ChainProcessor(StatefulProcessor):
    """Decides which pages of one search belong to its unbroken chain.

    Emits a page whenever its decision is new or changes; NULL takes back a page whose
    fetch has landed under a lower page_id.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.pages = handle.getMapState("pages", "page_no int", "page_id long, ok boolean, leads_on boolean")
        self.length = handle.getValueState("length", "pages int")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        decisions, changed = {}, []
        for r in rows:
            held = self.pages.getValue((r.page_no,))
            if held is not None and held[0] <= r.page_id:
                continue
            if held is not None:
                decisions[held[0]] = None
            self.pages.updateValue((r.page_no,), (r.page_id, r.ok, r.leads_on))
            decisions[r.page_id] = False
            changed.append(r.page_no)
        if changed:
            self.walk_on(min(changed), decisions)
        for page_id, kept in decisions.items():
            yield Row(page_id=page_id, kept=kept)

    def walk_on(self, first: int, decisions: dict) -> None:
        """Judge the pages from ``first`` on, if the chain reaches it."""
        length = self.length.get()[0] if self.length.exists() else 0
        if first > length + 1:
            return
        page_no = first
        reached = first == 1 or self.pages.getValue((first - 1,))[2]
        while reached and (page := self.pages.getValue((page_no,))) is not None and page[1]:
            decisions[page[0]] = True
            reached, page_no = page[2], page_no + 1
        for behind in range(page_no, length + 1):
            decisions[self.pages.getValue((behind,))[0]] = False
        self.length.update((page_no - 1,))

    def close(self) -> None:
        pass


def stream_page_chain(
    spark: SparkSession, landing: str, root: str, files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER
) -> DataFrame:
    """page_id and kept of every counted page, as ``page_chain`` without a page cap gives them.

    Works off all files that landed since the last call with the same ``root``. The
    result depends neither on the order of landing nor on the micro-batches.
    """
    from . import chains as this_module

    cloudpickle.register_pickle_by_value(this_module)
    log = BatchCommitLog(spark, root)
    steps = chain_steps(page_facts(landed_stream(spark, landing, files_per_trigger)))
    decided = steps.groupBy(*CHAIN_KEY).transformWithState(ChainProcessor(), DECISIONS, outputMode="Update", timeMode="None")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if log.committed(batch_id):
            return
        path = log.attempt_folder("decisions", batch_id)
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.parquet(path)
        log.commit(batch_id, {"decisions": path})

    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        _run(decided, handle, f"{log.root}/_checkpoint", mode="update")
    finally:
        spark.conf.set(STATE_STORE, before) if before else spark.conf.unset(STATE_STORE)
    logged = log.read("decisions", StructType([*DECISIONS.fields, StructField("batch_id", LongType())]))
    latest = logged.groupBy("page_id").agg(F.max_by(F.struct("kept"), "batch_id").getField("kept").alias("kept"))
    return latest.where("kept IS NOT NULL")
