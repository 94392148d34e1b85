"""Dimension history: loads applied one by one, again, and rebuilt."""

from pyspark.sql import functions as F

from shoplens.plans import history
from shoplens.sources.tables import read_raw


def test_loads_one_after_another(spark, odd_dir, tmp_path):
    loads = read_raw(spark, odd_dir, "product_loads").persist()
    times = sorted(r[0] for r in loads.select("loaded_at").distinct().collect())
    for upto in (times[4], times[5], times[5], times[-1]):
        history.update_history(spark, str(tmp_path / "steps"), "products", loads.filter(F.col("loaded_at") <= upto))
    history.update_history(spark, str(tmp_path / "once"), "products", loads)
    steps, once = (history.stored_history(spark, str(tmp_path / name), "products") for name in ("steps", "once"))
    assert steps.exceptAll(once).count() == once.exceptAll(steps).count() == 0
    for time in (times[0], times[5], times[-1]):
        load = loads.filter(F.col("loaded_at") == time).drop("loaded_at").distinct()
        rebuilt = history.load_at(steps, time)
        assert rebuilt.exceptAll(load).count() == load.exceptAll(rebuilt).count() == 0
