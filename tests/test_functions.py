"""Strict JSON verdicts, typed members and the in_cidr rule function."""

from pyspark.sql import functions as F

from tripwire.functions import jsonvals, network


def test_verdicts(spark):
    cases = {'{"a":1}': None, "{}": None, "{x": "not_json", "": "not_json", None: "not_json",
             "[1,2]": "not_object", "null": "not_object", '"s"': "not_object",
             '{"a":1,"a":2}': "not_json", "{'a':1}": "not_json", "﻿{}": "not_json",
             '{"a":1} x': "not_json", '{"a":{"b":1,"b":2}}': "not_json"}
    df = spark.createDataFrame([(k,) for k in cases], "value STRING")
    got = {r["value"]: r["v"] for r in df.select("value", jsonvals.json_verdict("value").alias("v")).collect()}
    assert got == cases


def test_epoch_member(spark):
    cases = {'{"t": 5}': 5, '{"t": 5.9}': 5, '{"t": "123"}': 123, '{"t": "12a"}': None,
             '{"t": true}': None, '{"t": null}': None, "{}": None, '{"t": 1.5e3}': 1500}
    df = spark.createDataFrame([(k,) for k in cases], "value STRING")
    got = {r["value"]: r["e"] for r in df.select(
        "value", jsonvals.epoch_member(F.try_parse_json("value"), "$.t").alias("e")).collect()}
    assert got == cases


def test_in_cidr(spark):
    network.register(spark)
    cases = {"10.255.1.2": True, " 10.255.0.13": True, "10.254.0.1": False, "fd00::1": False,
             "10.255.300.1": False, "junk": False, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "ip STRING")
    got = {r["ip"]: r["m"] for r in df.select("ip", F.expr("in_cidr(ip, '10.255.0.0/16')").alias("m")).collect()}
    assert got == cases
