"""Expected facility population per region against a plain weighted fit."""

import numpy as np
import pytest

from arealens.columns import MODEL_FEATURES
from arealens.operators.expected import expected_region_population

SCHEMA = "STATE string, E_TOTPOP bigint, TOTAL_PRISON_POP bigint, " + ", ".join(f"{f} double" for f in MODEL_FEATURES)


def areas(seed, n=240):
    rng = np.random.default_rng(seed)
    x = rng.uniform(1, 30, (n, len(MODEL_FEATURES)))
    x[:, 2] = rng.uniform(15_000, 60_000, n)
    region, people = rng.choice(["A", "B", "C", "D"], n, p=[0.6, 0.2, 0.15, 0.05]), rng.integers(500, 900_000, n)
    held = (people * np.maximum(0.002 + x[:, 0] * 2e-4 + rng.normal(0, 1e-3, n), 0)).astype(int)
    return region, people, held, x


def found(spark, region, people, held, x):
    rows = [(str(r), int(p), int(h), *map(float, v)) for r, p, h, v in zip(region, people, held, x)]
    return {r.region: r for r in expected_region_population(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_expectations_equal_a_weighted_fit_on_the_other_regions(spark):
    region, people, held, x = areas(1)
    people[0] = 0
    rows = found(spark, region, people, held, x)
    design, used = np.column_stack([np.ones(len(x)), x]), people > 0
    for name, row in rows.items():
        own, others = used & (region == name), used & (region != name)
        root = np.sqrt(people[others])
        beta = np.linalg.lstsq(design[others] * root[:, None], held[others] / people[others] * root, rcond=None)[0]
        assert row.expected_population == pytest.approx(people[own] @ (design[own] @ beta), rel=1e-6)
        assert (row.areas, row.E_TOTPOP, row.TOTAL_PRISON_POP) == (own.sum(), people[own].sum(), held[own].sum())
        assert row.ratio == pytest.approx(row.TOTAL_PRISON_POP / row.expected_population)
    changed = found(spark, region, people, np.where(region == "A", held * 9, held), x)
    assert changed["A"].expected_population == pytest.approx(rows["A"].expected_population, rel=1e-9)
    assert changed["B"].expected_population != pytest.approx(rows["B"].expected_population, rel=1e-3)


def test_expectations_are_null_without_a_settled_model(spark):
    region, people, held, x = areas(2, 60)
    x[region != "A", 4] = 3.5  # constant outside of one region
    rows = found(spark, region, people, held, x)
    assert rows["A"].expected_population is None and rows["A"].ratio is None
    assert rows["B"].expected_population is not None
    few = found(spark, np.array(["A"] * 46 + ["B"] * 14), *areas(3, 60)[1:])
    assert few["A"].expected_population is None and few["B"].expected_population is not None
    assert found(spark, *(column[:0] for column in areas(4, 10))) == {}
