import os

import pytest

from chargebase.functions.county import COUNTY_DICTIONARY
from chargebase.plans import jobs
from tests.reference_sql import assert_same_as_statement, named_statements, stations_connection

FOLDERS = ["sf0.001", "odd"]
REPORTS = sorted(named_statements("operators/reports.sql"))


@pytest.fixture(scope="module", params=FOLDERS)
def chain(request, data_root):
    source = os.path.join(data_root, request.param)
    if not os.path.isdir(source):
        pytest.skip(f"{request.param} not present")
    return source, stations_connection(source, COUNTY_DICTIONARY)


def test_clean_stations_matches_reference_sql(spark, chain):
    source, con = chain
    assert_same_as_statement(jobs.clean_stations(spark, source), con, "SELECT * FROM clean")


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_reference_sql(spark, chain, name):
    source, con = chain
    assert_same_as_statement(getattr(jobs, name)(spark, source), con, named_statements("operators/reports.sql")[name])


DASHBOARDS = sorted(named_statements("operators/dashboards.sql"))


def test_connections_match_reference_sql(spark, chain):
    source, con = chain
    assert_same_as_statement(jobs.explode_connections(spark, source), con, "SELECT * FROM connections")


@pytest.mark.parametrize("name", DASHBOARDS)
def test_dataset_matches_reference_sql(spark, chain, name):
    source, con = chain
    assert_same_as_statement(getattr(jobs, name)(spark, source), con, named_statements("operators/dashboards.sql")[name])


SPATIAL = sorted(named_statements("operators/spatial.sql"))


@pytest.mark.parametrize("name", SPATIAL)
def test_spatial_report_matches_brute_force_sql(spark, chain, name):
    source, con = chain
    assert_same_as_statement(getattr(jobs, name)(spark, source), con, named_statements("operators/spatial.sql")[name])
