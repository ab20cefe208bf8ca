import os

import pytest

from chargebase.plans import jobs
from tests.reference_sql import assert_same_rows, sql_file

CASES = [
    ("latest_station_versions", "sources/latest_station_versions.sql"),
    ("parse_tariff", "functions/parse_tariff.sql"),
    ("landing_completeness", "operators/landing_completeness.sql"),
    ("landing_lateness", "operators/landing_lateness.sql"),
    ("station_change_log", "operators/station_change_log.sql"),
    ("station_history_scd2", "operators/station_history_scd2.sql"),
    ("station_outages", "operators/station_outages.sql"),
    ("connector_availability_history", "operators/connector_availability.sql"),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,path", CASES)
def test_matches_reference_sql(spark, data_root, folder, name, path):
    source = os.path.join(data_root, folder)
    if not os.path.isdir(source):
        pytest.skip(f"{folder} not present")
    assert_same_rows(getattr(jobs, name)(spark, source), sql_file(path), source)
