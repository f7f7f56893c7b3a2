"""Jobs over tables that come as DataFrames, as from a database, in place of files in the source folder."""
import os

import pytest
from pyspark.sql import functions as F

from wingspan.plans import matrix, model, sensors, streams, tables
from wingspan.plans.common import Inputs
from wingspan.sources.tables import Source, read_flight_csv_folder, small_files


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def given(spark, folder, tmp_path_factory):
    """All raw tables as a database may return them: other column order, upper-case names, decimals and zoned times."""
    def read(name):
        df = spark.read.parquet(f"{folder}/{name}.parquet")
        types = {"double": "decimal(30,12)", "timestamp_ntz": "timestamp"}
        return df.select(*[F.col(c).cast(types.get(t, t)).alias(c.upper()) for c, t in reversed(df.dtypes)])
    return Source(str(tmp_path_factory.mktemp("no-tables")), **{n: read(n) for n in (
        "sensor_files", "aircraftutilization", "maintenanceevents")})


@pytest.mark.parametrize("job", [tables.utilization_kpis, tables.unscheduled_events, tables.horizon_labels, sensors.route_sensor_stats,
                                 matrix.join_loss_report, matrix.fleet_daily_summary, model.train_test_split])
def test_jobs_take_tables_as_frames(spark, folder, given, job):
    rounded = lambda df: sorted(repr([round(v, 6) if isinstance(v, float) else v for v in r]) for r in df.collect())
    expected = rounded(job(spark, folder))
    assert expected and rounded(job(spark, given)) == expected


def test_the_mark_of_given_tables_follows_their_rows(spark, given):
    events = given.tables["maintenanceevents"]
    mark = Inputs(spark, given).mark()
    assert Inputs(spark, Source(given, maintenanceevents=events.repartition(3))).mark() == mark
    fewer = Inputs(spark, Source(given, maintenanceevents=events.where("MAINTENANCEID % 2 = 0"))).mark()
    assert fewer[:2] == mark[:2] and fewer[2] != mark[2]


def test_unknown_tables_and_streams_of_given_tables_are_errors(spark, given):
    with pytest.raises(ValueError, match="unknown tables events"):
        Source("fleet", events=given.tables["maintenanceevents"])
    with pytest.raises(ValueError, match="given as a DataFrame"):
        streams.utilization_merge(spark, given)


def test_a_task_reads_many_small_flight_files(spark, tmp_path):
    for i in range(300):
        (tmp_path / f"010120-AAA-BBB-{i:04d}-ZZ-AAA.csv").write_text("date;series;value\n")
    before = spark.conf.get("spark.sql.files.openCostInBytes")
    with small_files(spark):
        files = read_flight_csv_folder(spark, str(tmp_path))
        assert files.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism + 1
        assert files.count() == 300
    assert spark.conf.get("spark.sql.files.openCostInBytes") == before
