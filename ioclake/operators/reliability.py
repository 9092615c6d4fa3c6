"""Chances that reports are malicious, with scan engines weighed by how reliable they prove to be."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ioclake.session import stored

ROUNDS = 20


def weighted_chances(reports: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``p_malicious`` of reports with a non-empty list ``scans`` of ``engine, bad``; all other columns identify a report.

    At first, a report's chance is the share of its engines that call it
    malicious. Each round rates every engine by how often it says so of
    malicious and of benign reports, then weighs all votes by these rates.

    Votes are numbers that stay with their report, so a round is one pass over the
    reports that shuffles two sums per engine and answer. Only the rates pass from
    round to round.
    """
    key = [c for c in reports.columns if c != "scans"]
    reports = stored(reports, "scans")
    engines = sorted(r.engine for r in reports.select(F.explode("scans.engine").alias("engine")).distinct().collect())
    names = F.lit(engines) if engines else F.array().cast("array<string>")
    # Engine k has the votes 2k - 1 (clean) and 2k (bad); vote 0 stands for the report itself.
    votes = F.transform("scans", lambda s: (2 * F.array_position(names, s["engine"]) - 1 + s["bad"].cast("int")).cast("int"))
    share = F.size(F.filter("scans", lambda s: s["bad"])) / F.size("scans")
    reports = stored(reports.select(*key, share.alias("share"), F.concat(F.array(F.lit(0)), votes).alias("votes")), "votes")
    chance = F.col("share")
    for _ in range(rounds):
        p = F.col("p")
        sums = (reports.select("votes", chance.alias("p")).select("p", F.explode("votes").alias("vote"))
                .groupBy("vote").agg(F.sum(p).alias("bad"), F.sum(1 - p).alias("clean")).collect())
        if sums:
            chance = _chance(_weights({r.vote: (r.bad, r.clean) for r in sums}, len(engines)))
    return reports.select(*key, chance.alias("p_malicious"))


def _weights(sums: dict[int, tuple[float, float]], n_engines: int) -> list[float]:
    """What each vote adds to the log odds of being benign, from the summed chances of its reports (malicious, benign)."""
    bad, clean = sums[0]
    weights = [math.inf if bad == 0 else -math.inf if clean == 0 else math.log(clean / bad)]
    for k in range(1, n_engines + 1):
        no, yes = sums.get(2 * k - 1, (0.0, 0.0)), sums.get(2 * k, (0.0, 0.0))
        hit, false_alarm = ((y + 1) / (y + n + 2) for y, n in zip(yes, no))
        weights += [math.log((1 - false_alarm) / (1 - hit)), math.log(false_alarm / hit)]
    return weights


def _chance(weights: list[float]) -> Column:
    weight = F.lit(weights)
    return 1 / (1 + F.exp(F.aggregate("votes", F.lit(0.0), lambda total, vote: total + F.get(weight, vote))))
