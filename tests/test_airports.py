from flightops.operators import airports
from tests.helpers import lookup


def test_parse_and_zones(spark):
    rows = [(1, "El Paso, TX: X"), (2, "Dallas, TX: X"), (3, "Washington, DC: X"), (4, "Austin, tx: Y"),
            (5, "Nowhere TX: Z"), (6, None), (7, "Pensacola, FL: Regional: Annex"), (8, "Boise, ID Field"),
            (9, "Coeur d'Alene, ID: Pappy")]
    got = {r["Code"]: r for r in airports.airport_timezones(lookup(spark, rows)).collect()}
    parsed = {r["Code"]: r for r in airports.parse_airport_lookup(lookup(spark, rows)).collect()}
    assert got[1]["tz"] == "America/Denver"
    assert got[2]["tz"] == "America/Chicago"
    assert not got[3]["is_us"] and got[3]["tz"] is None
    assert not got[4]["is_us"]  # lower-case state is not US
    assert parsed[5]["state"] is None and parsed[5]["city"] == "Nowhere TX"
    assert parsed[6]["city"] is None and not got[6]["is_us"]
    assert parsed[7]["airport_name"] == "Regional: Annex" and got[7]["tz"] == "America/Chicago"
    assert parsed[8]["airport_name"] is None and parsed[8]["state"] == "ID Field"
    assert got[9]["tz"] == "America/Los_Angeles"
