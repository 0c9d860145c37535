"""How many weeks a project's open items will take, from the items it finished in past weeks."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worklens.operators.kpis import is_open
from worklens.operators.versions import cycle_time

#: Finished items are counted in steps of one, or of so many that this many steps make up all open ones.
MOST_STEPS = 1 << 20


def _sum_of(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distribution of the sum of two independent numbers; the last entry stands for all from there on."""
    size = len(a)
    length = 1 << (2 * size - 1).bit_length()
    both = np.clip(np.fft.irfft(np.fft.rfft(a, length) * np.fft.rfft(b, length), length), 0, None)
    out = both[:size].copy()
    out[-1] = max(0.0, 1.0 - out[:-1].sum())
    return out


def weeks_needed(finished: list[int], weeks: int, open_items: int, chances: list[float]) -> list[int | None]:
    """Fewest weeks that finish ``open_items`` with each of the ``chances``.

    Each week finishes as many items as one of the ``weeks`` past ones drawn at random;
    ``finished`` holds the counts of those that finished any. The distributions for 1, 2,
    4... weeks come from doubling, and the number of weeks is put together from them.
    """
    if open_items == 0:
        return [0] * len(chances)
    if not any(finished):
        return [None] * len(chances)
    step = max(1, open_items / MOST_STEPS)
    size = int(np.ceil(open_items / step))
    week = np.zeros(size + 1)
    for count in finished:
        # A count between two steps is dealt to both, so that the mean stays.
        at = min(count / step, size)
        low = int(at)
        week[low] += (1 - (at - low)) / weeks
        week[min(low + 1, size)] += (at - low) / weeks
    week[0] += 1 - len(finished) / weeks
    doubled = [week]
    while doubled[-1][-1] < max(chances):
        doubled.append(_sum_of(doubled[-1], doubled[-1]))
    out = []
    for chance in chances:
        done, total = 0, np.eye(1, size + 1)[0]
        for power in reversed(range(len(doubled))):
            longer = _sum_of(total, doubled[power])
            if longer[-1] < chance - 1e-9:
                done, total = done + (1 << power), longer
        out.append(done + 1)
    return out


def completion_forecast(df: DataFrame, current: DataFrame, first_week: date, last_week: date) -> DataFrame:
    """Per project: open items, items finished in past weeks, and the weeks until all are done.

    Past weeks are those after ``first_week`` and before ``last_week`` (Mondays). An item
    is finished in the week of its first Done version and counts for its current project.
    """
    weeks = max((last_week - first_week).days // 7 - 1, 0)
    week = F.to_date(F.date_trunc("week", "done_at"))
    done = cycle_time(df).select(F.col("id").alias("done_id"), week.alias("week")).where(
        (F.col("week") > F.lit(first_week)) & (F.col("week") < F.lit(last_week)))
    items = current.select("id", "projectid", is_open(F.col("stage")).cast("bigint").alias("open"))
    per_week = (items.join(done, items["id"] == done["done_id"], "left").groupBy("projectid", "week")
                .agg(F.sum("open").alias("open"), F.count("week").alias("finished")))
    # One row per project with a number for each week, however many items it has.
    projects = per_week.groupBy("projectid").agg(
        F.sum("open").alias("open_items"), F.sum("finished").alias("finished_items"),
        F.collect_list(F.when(F.col("finished") > 0, F.col("finished"))).alias("finished"))

    @F.pandas_udf("weeks_p50 bigint, weeks_p85 bigint")
    def forecast(open_items: pd.Series, finished: pd.Series) -> pd.DataFrame:
        found = [weeks_needed(list(f), weeks, n, [0.5, 0.85]) for n, f in zip(open_items, finished)]
        return pd.DataFrame(found, columns=["weeks_p50", "weeks_p85"], dtype="Int64")

    return projects.select("projectid", "open_items", "finished_items", forecast("open_items", "finished").alias("f")).select(
        "projectid", "open_items", "finished_items", "f.weeks_p50", "f.weeks_p85")
