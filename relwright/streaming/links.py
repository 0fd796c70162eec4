"""Author-module links judged as they arrive, with each module's authors as keyed state.

The state of a module is the list of authors linked to it, at most as many as the cap. A
link is judged against that list and the links before it in its own batch, so no earlier
batch is read again, and the state that Spark restores with the stream's checkpoint is all
that a restart needs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from relwright.operators.checks import known

STORE_CLASS = "spark.sql.streaming.stateStore.providerClass"
#: Keyed state with named variables needs this store.
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
JUDGED = "link_seq long, amaid long, amnumber string, accepted boolean, reason string"


def judge(rows: pd.DataFrame, linked: list[int], cap: int) -> tuple[pd.DataFrame, list[int]]:
    """Judge one module's links in link_seq order, given the authors linked before; returns the authors linked now.

    The first failing rule counts: module_full, null_key, author_unknown, module_unknown,
    duplicate_key. Only accepted links fill slots.
    """
    rows = rows.sort_values("link_seq", ignore_index=True)
    no_key = rows["amaid"].isna() | rows["amnumber"].isna()
    valid = ~no_key & rows["author_ok"] & rows["module_ok"]
    fresh = rows[valid & ~rows["amaid"].isin(linked)].drop_duplicates("amaid").index[: cap - len(linked)]
    linked = linked + rows["amaid"][fresh].astype("int64").tolist()
    full_from = len(rows) if len(linked) < cap else fresh[-1] + 1 if len(fresh) else 0
    accepted = rows.index.isin(fresh)
    reason = np.select(
        [accepted, rows.index >= full_from, no_key, ~rows["author_ok"], ~rows["module_ok"]],
        ["", "module_full", "null_key", "author_unknown", "module_unknown"], "duplicate_key",
    )
    judged = rows[["link_seq", "amaid", "amnumber"]].assign(accepted=accepted, reason=np.where(accepted, None, reason))
    return judged, linked


class ModuleAuthors(StatefulProcessor):
    """Keeps the linked authors of each module."""

    def __init__(self, cap: int):
        self.cap = cap

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.linked = handle.getValueState("linked", "authors array<long>")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        held = list(self.linked.get()[0]) if self.linked.exists() else []
        judged, linked = judge(pd.concat(list(rows), ignore_index=True), held, self.cap)
        if len(linked) > len(held):
            self.linked.update((linked,))
        yield judged

    def close(self) -> None:
        pass


def judged_links(links: DataFrame, authors: DataFrame, modules: DataFrame, cap: int) -> DataFrame:
    """The stream ``links`` judged: JUDGED rows, each once.

    A module's links of one batch meet in one task, so the files taken per batch bound what
    a task holds. The session must use the ROCKS_DB store when the stream starts.
    """
    flagged = known(links.select("link_seq", "amaid", "amnumber"), "amaid", authors, "aid", "author_ok")
    flagged = known(flagged, "amnumber", modules, "number", "module_ok")
    # Links without a module fill no slots, so they are spread by their own number.
    group = F.coalesce(F.concat(F.lit("m"), "amnumber"), F.pmod("link_seq", F.lit(1024)).cast("string"))
    return flagged.withColumn("state_key", group).groupBy("state_key").transformWithStateInPandas(
        ModuleAuthors(cap), outputStructType=JUDGED, outputMode="Append", timeMode="None")
