"""Address lookup and directory checks against brute force on small made-up directories."""

import itertools

from clicktier.operators.regions import ip_region_join, lookup_province, validate_ranges

RANGES = [
    (3221225984, 3221226239, "Aland|0|North|Town|NetA"),      # 192.0.2.0 - 192.0.2.255
    (3325256704, 3325256959, "Aland|0|0|0|NetB"),             # 198.51.100.0/24, unknown province
    (167772160, 184549375, "0|0|0|intranet|0"),               # 10.0.0.0/8
    (3405803776, 3405804031, "Bland|0|South|City|NetC"),      # 203.0.113.0/24
]


def test_lookup_ends_gaps_and_malformed(spark):
    ranges = spark.createDataFrame(RANGES, "start_ip BIGINT, end_ip BIGINT, region STRING")
    ips = ["192.0.2.0", "192.0.2.255", "192.0.3.0", "198.51.100.7", "10.1.2.3", "203.0.113.9",
           "256.1.1.1", "1.2.3", "abc", "192.0.2.10"]
    df = spark.createDataFrame([(ip,) for ip in ips], "ip STRING")
    got = {r.ip: (r.ip_number, r.city) for r in ip_region_join(df, ranges).collect()}
    assert got["192.0.2.0"] == (3221225984, "North")
    assert got["192.0.2.255"] == (3221226239, "North")
    assert got["192.0.3.0"] == (3221226240, "")
    assert got["198.51.100.7"][1] == ""
    assert got["10.1.2.3"][1] == ""
    assert got["203.0.113.9"][1] == "South"
    assert got["256.1.1.1"] == (None, "")
    assert got["1.2.3"] == (None, "")
    assert got["abc"] == (None, "")


def test_lookup_matches_brute_force_on_real_directory(spark, sample_dir):
    from clicktier.sources.tables import InputTables
    t = InputTables(spark, sample_dir)
    ranges = t.ip_ranges().collect()
    addrs = t.hot_events().select("ip").distinct()
    got = {r.ip: r.city for r in lookup_province(addrs, t.ip_ranges()).collect()}
    for ip, city in got.items():
        a, b, c, d = (int(x) for x in ip.split("."))
        n = a * 2 ** 24 + b * 2 ** 16 + c * 256 + d
        hits = [r.region for r in ranges if r.start_ip <= n <= r.end_ip]
        expected = ""
        if hits:
            fields = hits[0].split("|")
            expected = fields[2] if len(fields) > 2 and fields[2] != "0" else ""
        assert city == expected, ip


def test_validate_reports_each_failure_against_brute_force(spark):
    rows = [
        (100, 200, "A|0|P|C|I"),
        (150, 160, "A|0|P|C|I"),        # inside the first
        (300, 250, "A|0|P|C|I"),        # reversed
        (400, 500, "A|0|P|C"),          # four fields
        (500, 600, "A|0|P|C|I"),        # shares 500 with the previous row
        (4294967290, 4294967300, "A|0|P|C|I"),  # beyond the address space
        (700, 800, "A|0|P|C|I"),        # clean
        (65530, 131080, "A|0|P|C|I"),   # spans buckets
        (131080, 131090, "A|0|P|C|I"),  # touches the end of the previous one
    ]
    df = spark.createDataFrame(rows, "start_ip BIGINT, end_ip BIGINT, region STRING")
    got = {(r.start_ip, r.end_ip, r.reason) for r in validate_ranges(df).collect()}
    expected = set()
    for s, e, region in rows:
        if s > e:
            expected.add((s, e, "reversed"))
        if min(s, e) < 0 or max(s, e) > 4294967295:
            expected.add((s, e, "out_of_space"))
        if len(region.split("|")) != 5:
            expected.add((s, e, "bad_region"))
    for (s1, e1, r1), (s2, e2, r2) in itertools.permutations(rows, 2):
        if s1 <= e1 and s2 <= e2 and s1 <= e2 and s2 <= e1:
            expected.add((s1, e1, "overlap"))
    assert got == expected
