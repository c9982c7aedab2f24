"""Name histories against a plain version, whatever the order of drops; all names are made up."""

from __future__ import annotations

import random
import uuid

import pytest

from paddock.plans import names

DROPS = [f"2021-01-{d:02d}" for d in range(1, 11)]


@pytest.mark.parametrize("order", [[DROPS], [[d] for d in (DROPS[4], DROPS[0], DROPS[9], DROPS[5])] + [DROPS[1:4] + DROPS[6:9], DROPS[4:6]]])
def test_names_valid_at_each_drop(spark, tiny_tables, order):
    """Names change and change back, some are null, and some drops leave an id out."""
    r = random.Random(3)
    given = {(i, d): r.choice(["Ada", "Ada", "Bo", None]) for i in range(12) for d in DROPS if r.random() > 0.1}
    given |= {(0, d): "Cy" if d < DROPS[3] or d > DROPS[6] else "Di" for d in DROPS}
    table = f"names_{uuid.uuid4().hex[:8]}"
    for drops in order:
        rows = [(i, name, d) for (i, d), name in given.items() if d in drops]
        history = names.record_names(spark.createDataFrame(rows + rows[:1], "id long, name string, file_date string"), table)
    want = {}
    for i in range(12):
        for before, d in zip([None, *DROPS], DROPS):
            if (i, d) in given:
                goes_on = (i, before) in given and given[i, before] == given[i, d]
                want[i, d] = given[i, d], want[i, before][1] if goes_on else d
    periods = [(x.id, x.name, x.since) for x in history.collect()]
    assert len(periods) == len(set(periods)) and set(periods) == {(i, name, since) for (i, _), (name, since) in want.items()}
    asked = [(n, i, d) for n, (i, d) in enumerate([(i, d) for i in [*range(13), None] for d in DROPS] * 2)]
    got = names.with_names(spark.createDataFrame(asked, "row long, driver_id long, file_date string"), history, "driver_id", "driver_name")
    assert sorted((x.row, x.driver_name, x.driver_name_since) for x in got.collect()) == [(n, *want.get((i, d), (None, None))) for n, i, d in asked]
