"""Refits and uses of the model against a plain Python version of the same formulas."""

import hashlib
import math
import zipfile
from collections import Counter, defaultdict
from datetime import datetime, timezone

import pytest

from rateline.operators import effects
from rateline.plans import jobs, refits
from rateline.sources import zips

KEYS = ["movieId", "userId", "genres", "date", "released"]


def fit_and_score(fitted, scored, lams, keys=KEYS):
    """After each effect: the error on ``scored``, rows with an unseen key of it, and of any so far."""
    mu = sum(r["rating"] for r in fitted) / len(fitted)
    sides = [[[r, r["rating"] - mu, False] for r in rows] for rows in (fitted, scored)]
    out = []
    for key, lam in zip(keys, lams, strict=True):
        sums = defaultdict(lambda: [0, 0.0])
        for r, left, _ in sides[0]:
            sums[r[key]][0] += 1
            sums[r[key]][1] += left
        b = {k: s / (n if key == "released" else 1) / (n + lam) for k, (n, s) in sums.items()}
        new = sum(r[key] not in b for r, _, _ in sides[1])
        for row in (row for side in sides for row in side):
            row[1] -= b.get(row[0][key], 0.0)
            row[2] |= row[0][key] not in b
        out.append((math.sqrt(sum(x[1] ** 2 for x in sides[1]) / len(sides[1])), new, sum(x[2] for x in sides[1])))
    return out


def rows_of(df):
    return [r.asDict() for r in df.collect()]


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def parts(spark, folder):
    a = jobs.analysis(spark, folder)
    return {name: rows_of(a.split(name)) for name in ("train", "test", "dev", "validation")}


def test_each_effect_gets_its_best_lambda(spark, folder, parts):
    rows = refits.tune_effect_lambdas(spark, folder).collect()
    lams = []
    for i, row in enumerate(rows[:5], 1):
        tried = {lam: fit_and_score(parts["train"], parts["test"], [*lams, lam], KEYS[:i])[-1] for lam in effects.LAMBDA_GRID}
        best = min(tried, key=lambda lam: (tried[lam][0], lam))
        assert (row.lam, row.n_unseen) == (best, tried[best][2])
        assert row.rmse == pytest.approx(tried[best][0], abs=2e-6)
        lams.append(best)
    rmse, _, unseen = fit_and_score(parts["dev"], parts["validation"], lams)[-1]
    assert rows[5].n_unseen == unseen and rows[5].rmse == pytest.approx(rmse, abs=2e-6)


def test_time_effects(spark, folder, parts):
    def when(row):
        return datetime.fromtimestamp(row["timestamp"], timezone.utc)

    counts = Counter((r["userId"], when(r).date()) for r in parts["dev"] + parts["validation"])
    timed = {name: [r | {"movie_year": (r["movieId"], when(r).year), "user_year": (r["userId"], when(r).year),
                         "day_count": counts[r["userId"], when(r).date()]} for r in parts[name]] for name in ("train", "test")}
    want = fit_and_score(timed["train"], timed["test"], [5] * 8, [*KEYS, "movie_year", "user_year", "day_count"])[4:]
    got = refits.time_effects_model(spark, folder).collect()
    assert [r.rmse for r in got] == pytest.approx([w[0] for w in want], abs=2e-6)
    assert [r.n_unseen for r in got] == [want[0][2], *(w[1] for w in want[1:])]
    assert got[0].gain is None and got[1].gain == pytest.approx(want[0][0] - want[1][0], abs=2e-6)


def test_cross_validation(spark, folder, parts):
    def fold(row):
        return int(hashlib.md5(f"3:{row['userId']}:{row['movieId']}".encode()).hexdigest()[:8], 16) % 5

    got = {r.lam: r for r in refits.cross_validate_lambda(spark, folder).collect()}
    folds = {key: defaultdict(set) for key in ("userId", "movieId")}
    for row in parts["dev"]:
        for key in folds:
            folds[key][row[key]].add(fold(row))
    for lam in (0.0, 10.0):
        errors, n = [], 0
        for i in range(5):
            held = [fold(r) == i and all(len(folds[key][r[key]]) > 1 for key in folds) for r in parts["dev"]]
            scored = [r for r, h in zip(parts["dev"], held, strict=True) if h]
            fitted = [r for r, h in zip(parts["dev"], held, strict=True) if not h]
            errors.append(fit_and_score(fitted, scored, [lam] * 5)[-1][0])
            n += len(scored)
        assert got[lam].rmse == pytest.approx(sum(errors) / 5, abs=2e-6) and got[lam].n_scored == n
    (chosen,) = [r for r in got.values() if r.chosen]
    assert chosen.rmse == min(r.rmse for r in got.values())
    want = fit_and_score(parts["dev"], parts["validation"], [chosen.lam] * 5)[-1][0]
    assert chosen.validation_rmse == pytest.approx(want, abs=2e-6)


def test_retraining_adds_drops_but_never_fits_validation_pairs(spark, folder, parts):
    movies = jobs.load_archive_movies(spark, folder)
    held = {(r["userId"], r["movieId"]) for r in parts["validation"]}
    latest = {}
    for r in parts["dev"] + rows_of(jobs.load_archive_ratings(spark, folder)):
        pair = r["userId"], r["movieId"]
        if pair not in held:
            latest[pair] = max(latest.get(pair, (0, 0.0)), (r["timestamp"], r["rating"]))
    fitted = spark.createDataFrame([(*p, r, t) for p, (t, r) in latest.items()], "userId long, movieId long, rating double, timestamp long")
    scored = jobs.analysis(spark, folder).validation.select("userId", "movieId", "rating", "timestamp")
    want = fit_and_score(*(rows_of(refits._with_features(df, movies)) for df in (fitted, scored)), [5] * 5)[-1][0]
    before, after = refits.retrain_with_drops(spark, folder).collect()
    assert after.rmse == pytest.approx(want, abs=2e-6)
    assert before.rmse == pytest.approx(fit_and_score(parts["dev"], parts["validation"], [5] * 5)[-1][0], abs=2e-6)
    assert (after.n_fit, after.n_users, after.n_movies) == (len(latest), len({u for u, _ in latest}), len({m for _, m in latest}))
    assert (before.published, after.published) == (before.rmse <= after.rmse, after.rmse < before.rmse)


def test_zipped_and_unpacked_drops_read_alike(spark, folder, tmp_path):
    lines = spark.read.parquet(f"{folder}/archive_lines.parquet").where("member != 'data/README.txt'")
    texts = defaultdict(str)
    for r in sorted(lines.collect(), key=lambda r: (r.archive, r.member, r.line_no)):
        texts[r.archive, r.member] += r.line + "\n"
    (tmp_path / "zips").mkdir()
    for (archive, member), text in texts.items():
        with zipfile.ZipFile(tmp_path / "zips" / archive, "a") as drop:
            drop.writestr(member, text.encode())
        file = tmp_path / "files" / archive.removesuffix(".zip") / member
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(text.encode())
    want = sorted(map(tuple, lines.select("archive", "member", "line_no", "line").collect()))
    assert sorted(map(tuple, zips.read_zip_archives(spark, str(tmp_path / "zips")).collect())) == want
    want = sorted((*r[:3], r[3].removeprefix("\ufeff") if r[2] == 1 else r[3]) for r in want)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")  # many splits per file
    try:
        assert sorted(map(tuple, zips.read_unpacked_archives(spark, str(tmp_path / "files")).collect())) == want
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_report_on_delivered_text(spark, folder):
    got = refits.archive_report(spark, folder).collect()
    assert [r.step for r in got] == list(range(1, 9))
    assert all(r.rmse == r.rmse_zero if r.n_unscored == 0 else r.rmse is None for r in got)
    assert all(r.rmse_zero is not None for r in got) and got[6].lam == got[7].lam
