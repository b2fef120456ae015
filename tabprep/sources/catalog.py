"""Named catalog tables that hand data from one stage to the next.

A stage writes every output under a name of its own and then points a view of
the wanted name to it.  So a table is replaced in one step, only once all
outputs of its stage are complete; until then, and after a failure, readers see the
old one.  Tables that no stage of the same run made are never touched: a
name that such a table holds is an error.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

#: The stored table behind each view that stages of this run made.
_STORED: dict[str, str] = {}


def table_stage(spark: SparkSession, inputs: Sequence[str],
                fn: Callable[..., dict[str, DataFrame]], drop: Sequence[str] = ()) -> dict[str, DataFrame]:
    """Call ``fn`` with the ``inputs`` tables (in order), publish each returned
    ``{name: frame}`` as a table, replacing earlier ones, then drop the ``drop`` tables
    that earlier stages made."""
    outputs = fn(*[spark.table(name) for name in inputs])
    stored: dict[str, str] = {}
    published: list[str] = []
    try:
        for name, frame in outputs.items():
            stored[name] = f"{name}_{uuid.uuid4().hex[:12]}"
            frame.write.saveAsTable(stored[name])
        for name, table in stored.items():
            spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {table}")
            published.append(name)
    finally:
        for name, table in stored.items():
            # The table that nothing shows any more: the earlier one, or the new one of a failed stage.
            unseen = _STORED.get(name) if name in published else table
            if name in published:
                _STORED[name] = table
            if unseen:
                spark.sql(f"DROP TABLE IF EXISTS {unseen}")
    for name in drop:
        if name in _STORED and name not in outputs:
            spark.sql(f"DROP VIEW IF EXISTS {name}")
            spark.sql(f"DROP TABLE IF EXISTS {_STORED.pop(name)}")
    return {name: spark.table(name) for name in outputs}
