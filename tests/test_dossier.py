"""Looking up trips by id in stored Silver."""

from __future__ import annotations

from trilha.plans import dossier
from trilha.plans.jobs import raw_from_archives
from trilha.plans.silver import build_silver, trip_ids
from trilha.sources.catalog import Layers
from trilha.sources.raw import read_archives, read_raw_tables


def rows_read(df):
    """Rows that the scans of an executed query took from the row groups they could not skip."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))


def test_lookup_equals_a_join_and_skips_row_groups(spark, sf001, tmp_path):
    layers = Layers(spark, "consulta_a", str(tmp_path))
    dossier.store_for_lookup(layers, build_silver(read_raw_tables(spark, sf001), strict=False))
    arriving = [r.id_viagem for r in trip_ids(raw_from_archives(read_archives(spark, sf001))["raw_viagem"]).collect()]
    stored = [r.id_viagem for r in layers.table("silver_viagem").limit(7).collect()]
    for table in dossier.RECORDS:
        for ids in (arriving, [*arriving, *stored, *stored], []):
            listed = spark.createDataFrame([(i,) for i in ids], "id_viagem string")
            expected = layers.table(table).join(listed, "id_viagem", "left_semi").select(*layers.table(table).columns)
            found = dossier.look_up(layers, table, ids)
            assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))
        between = [f"{i}0" for i in stored]  # inside the stored range, but no trip's id
        assert rows_read(dossier.look_up(layers, table, between)) == 0 < rows_read(layers.table(table))
