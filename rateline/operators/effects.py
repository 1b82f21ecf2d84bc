"""Additive bias model: a global mean plus effects fitted one after another.

Each effect is fitted once, in order, to the residual left by the mean and all
earlier effects, and never revisited:

    b_e[key] = sum(r) / (n + lam)        (shrink='sum'; lam 0 gives the mean residual)
    b_e[key] = mean(r) / (n + lam)       (shrink='mean')

A fit carries one slot per lambda: every effect table holds ``b`` as
``array<double>``, so a whole grid of lambdas costs one grouped aggregate per effect
and one scoring pass, without multiplying fact rows. Effect tables are materialized
as soon as they are fitted, so the plan of a later stage never re-derives earlier ones.
Join keys match null to null, and an unseen key gives a null prediction.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rateline.operators.relational import join_null_safe
from rateline.session import materialize


@dataclass(frozen=True)
class Effect:
    name: str
    key: str
    shrink: str = "sum"


MOVIE = Effect("movie", "movieId")
USER = Effect("user", "userId")
GENRES = Effect("genres", "genres")
WEEK = Effect("week", "date")
RELEASE = Effect("release", "released")

# Effects in fitting order; the regularized preset divides the release residual mean.
FIVE_EFFECTS = [MOVIE, USER, GENRES, WEEK, RELEASE]
REGULARIZED_EFFECTS = [MOVIE, USER, GENRES, WEEK, Effect("release", "released", "mean")]

# The lambda grid searched by the tuning step: 0 to 10 in steps of 0.5.
LAMBDA_GRID = [i / 2 for i in range(21)]


@dataclass
class BiasModel:
    mu: float | None
    n: int
    lams: list[float]
    effects: list[Effect]
    tables: list[DataFrame]
    #: Whether the shrink rule of the first effect differs between slots.
    mixed: bool = False

    def table(self, name: str) -> DataFrame:
        for e, t in zip(self.effects, self.tables):
            if e.name == name:
                return t
        raise KeyError(name)

    def at(self, slots: Sequence[int], store: Callable[[str, DataFrame], DataFrame] | None = None) -> BiasModel:
        """The model at some of its lambdas, in tables of their own: joins see how small these are,
        and rows carry no other slot."""
        store = store or _materialize
        tables = [store(e.name, t.select(e.key, "n", F.array(*(F.col("b")[s] for s in slots)).alias("b")))
                  for e, t in zip(self.effects, self.tables, strict=True)]
        return BiasModel(self.mu, self.n, [self.lams[s] for s in slots], self.effects, tables)


def _materialize(name: str, df: DataFrame) -> DataFrame:
    return materialize(df, f"effect_{name}")


def attach_effects(df: DataFrame, effects: Sequence[Effect], tables: Sequence[DataFrame],
                   prefix: str = "_b_") -> DataFrame:
    """Left-join each effect table onto ``df`` by its key (null matches null)."""
    out = df
    for e, t in zip(effects, tables):
        out = join_null_safe(out, t.select(e.key, F.col("b").alias(prefix + e.name)), [e.key], "left")
    return out


def _attach_slots(df: DataFrame, model: BiasModel) -> DataFrame:
    """Attach all effects with all slots, without carrying the first effect's through the next joins.

    Its slots come from one residual sum per key and differ in lambda alone. So it joins as one
    slot and the number of rows, and the others follow once all effects are joined.
    """
    if len(model.lams) < 2 or not model.effects or model.mixed:
        return attach_effects(df, model.effects, model.tables)
    first, name = model.effects[0], f"_b_{model.effects[0].name}"
    packed = _materialize(first.name, model.tables[0].select(first.key, F.struct("n", F.col("b")[0].alias("b")).alias("b")))
    joined = attach_effects(df, model.effects, [packed, *model.tables[1:]])
    slots = [f"{name}.b * ({name}.n + {_double(model.lams[0])}) / ({name}.n + {_double(lam)})" for lam in model.lams]
    return joined.withColumn(name, F.expr(f"array({', '.join(slots)})"))


def _double(value: float | None) -> str:
    """Exact SQL text for a double (shortest round-trip form, cast from a string)."""
    return "CAST(NULL AS DOUBLE)" if value is None else f"CAST('{float(value)!r}' AS DOUBLE)"


def _effects_sql(names: Sequence[str], slot: int, prefix: str = "_b_", unseen: str = "null") -> str:
    """SQL text of the sum of the named effects at ``slot`` (0.0 when there are none).

    Wide fits build hundreds of such sums; parsing SQL text costs one call each instead
    of one call per operator."""
    terms = [f"{prefix}{n}[{slot}]" for n in names]
    if unseen == "zero":
        terms = [f"coalesce({t}, 0.0D)" for t in terms]
    return "(" + " + ".join(["0.0D", *terms]) + ")"


def _sum_effects(names: Sequence[str], slot: int, prefix: str = "_b_", unseen: str = "null") -> Column:
    total = F.lit(0.0)
    for name in names:
        b = F.col(prefix + name)[slot]
        if unseen == "zero":
            b = F.coalesce(b, F.lit(0.0))
        total = total + b
    return total


def fit(train: DataFrame, effects: Sequence[Effect], lams: Sequence[float] = (0.0,),
        target: str = "rating",
        store: Callable[[str, DataFrame], DataFrame] | None = None,
        overrides: dict[int, dict[str, str]] | None = None) -> BiasModel:
    """Fit the mean and the effects in order, one slot of ``b`` per lambda.

    ``overrides`` maps a slot to ``{effect name: shrink}`` for slots whose shrink rule
    differs from the effect's own, so differently regularized variants share one pass.
    """
    return fit_nested(train, F.lit(True), effects, lams, [], target, store, overrides).inner()


def predictions(model: BiasModel, df: DataFrame, upto: int | None = None,
                unseen: str = "null") -> DataFrame:
    """Add ``pred``: one prediction per lambda slot, mu plus the first ``upto`` effects.

    No clipping to the rating scale. With ``unseen='null'`` an unseen key makes the
    prediction null; ``unseen='zero'`` treats the missing effect as 0.
    """
    upto = len(model.effects) if upto is None else upto
    effects, tables = model.effects[:upto], model.tables[:upto]
    joined = attach_effects(df, effects, tables)
    names = [e.name for e in effects]
    slots = [f"{_double(model.mu)} + {_effects_sql(names, s, unseen=unseen)}" for s in range(len(model.lams))]
    return joined.withColumn("pred", F.expr(f"array({', '.join(slots)})")).drop(*["_b_" + n for n in names])


def effect_columns(model: BiasModel, df: DataFrame, slot: int = 0) -> DataFrame:
    """Add ``b_<effect>`` for every effect of the model (lambda slot ``slot``)."""
    joined = attach_effects(df, model.effects, model.tables)
    for e in model.effects:
        joined = joined.withColumn("b_" + e.name, F.col("_b_" + e.name)[slot]).drop("_b_" + e.name)
    return joined


def sweep_scores(model: BiasModel, df: DataFrame, target: str = "rating") -> DataFrame:
    """RMSE per lambda slot: rows (lam, rmse, n_unscored, n)."""
    scored = predictions(model, df)
    aggs = [F.count(F.lit(1)).alias("n")]
    for s in range(len(model.lams)):
        err = F.col("pred")[s] - F.col(target)
        aggs += [F.sum(err * err).alias(f"_sse{s}"), F.count(F.col("pred")[s]).alias(f"_c{s}")]
    one = scored.agg(*aggs)
    rows = [F.struct(F.lit(lam).cast("double").alias("lam"),
                     F.when(F.col(f"_c{s}") == F.col("n"), F.sqrt(F.col(f"_sse{s}") / F.col("n")))
                     .alias("rmse"),
                     (F.col("n") - F.col(f"_c{s}")).alias("n_unscored"),
                     F.col("n").alias("n"))
            for s, lam in enumerate(model.lams)]
    return one.select(F.inline(F.array(*rows)))


def prefix_scores(model: BiasModel, df: DataFrame, target: str = "rating", slot: int = 0) -> DataFrame:
    """RMSE of every model prefix (mean only, then adding one effect at a time) in one
    pass: rows (step, rmse, n_unscored, n) with step 1 for the mean alone."""
    joined = attach_effects(df, model.effects, model.tables)
    names = [e.name for e in model.effects]
    mu = F.lit(model.mu).cast("double")
    aggs = [F.count(F.lit(1)).alias("n")]
    for k in range(len(names) + 1):
        pred = mu + _sum_effects(names[:k], slot)
        err = pred - F.col(target)
        aggs += [F.sum(err * err).alias(f"_sse{k}"), F.count(pred).alias(f"_c{k}")]
    one = joined.agg(*aggs)
    rows = [F.struct(F.lit(k + 1).alias("step"),
                     F.when(F.col(f"_c{k}") == F.col("n"), F.sqrt(F.col(f"_sse{k}") / F.col("n")))
                     .alias("rmse"),
                     (F.col("n") - F.col(f"_c{k}")).alias("n_unscored"),
                     F.col("n").alias("n"))
            for k in range(len(names) + 1)]
    return one.select(F.inline(F.array(*rows)))


def score_table(model: BiasModel, df: DataFrame, prefix_slot: int | None = None,
                sweep_slots: Sequence[int] | None = None, target: str = "rating") -> DataFrame:
    """One scoring pass over ``df``: rows (kind, step, lam, rmse, rmse_zero, n_unscored, n).

    kind 'prefix': the mean alone and each added effect (steps 1 to 1 + effects) at
    slot ``prefix_slot``; kind 'sweep': the full model at each of ``sweep_slots``.
    In ``rmse_zero`` the effect of an unseen key counts as 0; ``rmse`` is the same, but
    null when any row has such a key (``n_unscored`` of them do).
    """
    joined = _attach_slots(df, model)
    names = [e.name for e in model.effects]
    specs = []
    if prefix_slot is not None:
        specs += [("prefix", k + 1, None, names[:k], prefix_slot) for k in range(len(names) + 1)]
    specs += [("sweep", None, model.lams[s], names, s) for s in sweep_slots or []]
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, (_, _, _, used, slot) in enumerate(specs):
        err = f"({_double(model.mu)} + {_effects_sql(used, slot, unseen='zero')} - `{target}`)"
        aggs += [F.expr(f"sum({err} * {err}) AS _sse{i}"), F.expr(f"count({_effects_sql(used, slot)}) AS _c{i}")]
    one = joined.agg(*aggs)
    rows = []
    for i, (kind, step, lam, _, _) in enumerate(specs):
        rmse = F.sqrt(F.col(f"_sse{i}") / F.col("n"))
        rows.append(F.struct(F.lit(kind).alias("kind"), F.lit(step).cast("int").alias("step"),
                             F.lit(lam).cast("double").alias("lam"),
                             F.when(F.col(f"_c{i}") == F.col("n"), rmse).alias("rmse"), rmse.alias("rmse_zero"),
                             (F.col("n") - F.col(f"_c{i}")).alias("n_unscored"), F.col("n").alias("n")))
    return one.select(F.inline(F.array(*rows)))


def score_rows(model: BiasModel, df: DataFrame) -> DataFrame:
    """Add a one-slot model's ``pred``, ``n_unseen`` and ``pred_zero`` to each row.

    ``n_unseen`` counts the row's keys that the model has no effect for. They leave ``pred``
    null and count as 0 in ``pred_zero``.
    """
    names = ["_b_" + e.name for e in model.effects]
    joined = attach_effects(df, model.effects, model.tables)
    unseen = " + ".join(f"int({name} IS NULL)" for name in names)
    zero = f"{_double(model.mu)} + {_effects_sql([e.name for e in model.effects], 0, unseen='zero')}"
    scored = joined.withColumns({"n_unseen": F.expr(unseen), "pred_zero": F.expr(zero)})
    return scored.withColumn("pred", F.when(F.col("n_unseen") == 0, F.col("pred_zero"))).drop(*names)


#: Rows are stored once they have met an effect of more keys, so that later steps don't join it again.
MANY_KEYS = 20_000


@dataclass
class StepScore:
    """Error on the held-out rows once an effect is added. ``n_new`` of them have a key that this
    effect has not seen, ``n_unseen`` one that any effect so far has not."""

    effect: str
    lam: float
    rmse: float | None
    n_new: int
    n_unseen: int


def fit_stepwise(rows: DataFrame, fitted: Column, effects: Sequence[Effect], grids: Sequence[Sequence[float]],
                 target: str = "rating") -> list[StepScore]:
    """Fit effects one after another, each with the lambda that serves the held-out rows best.

    The mean and all effects are learnt from the rows where ``fitted`` holds. ``grids`` has
    one list of lambdas per effect, of which the one with the least error on the other
    rows is kept (the first on ties, and when there are no other rows). The effect of an
    unseen key counts as 0.
    """
    rows = rows.select(fitted.alias("_fitted"), F.col(target).cast("double").alias("_left"),
                       F.lit(False).alias("_unseen"), *dict.fromkeys(e.key for e in effects))
    mu = rows.where("_fitted").agg(F.avg("_left")).first()[0]
    rows = rows.withColumn("_left", F.expr(f"_left - {_double(mu)}"))
    scores = []
    for e, lams in zip(effects, grids, strict=True):
        total = "_sum / n" if e.shrink == "mean" else "_sum"
        slots = ", ".join(f"{total} / (n + {_double(lam)})" for lam in lams)
        sums = rows.where("_fitted").groupBy(e.key).agg(F.count(F.lit(1)).alias("n"), F.sum("_left").alias("_sum"))
        table = _materialize(e.name, sums.select(e.key, F.expr(f"array({slots}) AS _b")))
        rows = join_null_safe(rows, table, [e.key], "left")
        left = [f"(_left - coalesce(_b[{s}], 0.0D))" for s in range(len(lams))]
        errors = rows.where("NOT _fitted").agg(
            F.count_if(F.col("_b").isNull()), F.count_if(F.col("_b").isNull() | F.col("_unseen")),
            *(F.expr(f"sqrt(avg({x} * {x}))") for x in left)).first()
        new, unseen, *rmses = errors
        slot = min(range(len(lams)), key=lambda s: (rmses[s], s)) if rmses[0] is not None else 0
        scores.append(StepScore(e.name, float(lams[slot]), rmses[slot], new, unseen))
        rows = rows.withColumns({"_left": F.expr(left[slot]), "_unseen": F.col("_unseen") | F.col("_b").isNull()}).drop("_b")
        if e is not effects[-1] and table.count() > MANY_KEYS:
            rows = materialize(rows, f"left_by_{e.name}")
    return scores


@dataclass
class NestedFit:
    """Two models fitted in one pass per effect: an inner model on the rows flagged
    ``_in`` (one slot per ``inner_lams``) and an outer model on all rows (one slot per
    ``outer_lams``). Each stored table holds key, ``n``, ``n_in``, ``b`` and ``b_in``;
    ``b_in`` is null for keys without inner rows, which the inner model has not seen."""
    mu_in: float | None
    n_in: int
    mu: float | None
    n: int
    inner_lams: list[float]
    outer_lams: list[float]
    effects: list[Effect]
    tables: list[DataFrame]
    mixed: bool = False

    def inner(self) -> BiasModel:
        tables = [t.where(F.col("n_in") > 0).select(e.key, F.col("n_in").alias("n"), F.col("b_in").alias("b"))
                  for e, t in zip(self.effects, self.tables)]
        return BiasModel(self.mu_in, self.n_in, self.inner_lams, self.effects, tables, self.mixed)

    def outer(self, slot: int) -> BiasModel:
        """The outer model at one lambda slot, as a one-slot model."""
        tables = [t.select(e.key, "n", F.array(F.col("b")[slot]).alias("b"))
                  for e, t in zip(self.effects, self.tables)]
        return BiasModel(self.mu, self.n, [self.outer_lams[slot]], self.effects, tables)


def _attach_nested(df: DataFrame, effects: Sequence[Effect], tables: Sequence[DataFrame]) -> DataFrame:
    out = df
    for e, t in zip(effects, tables):
        right = t.select(e.key, F.col("b_in").alias("_bi_" + e.name), F.col("b").alias("_b_" + e.name))
        out = join_null_safe(out, right, [e.key], "left")
    return out


#: The first so many effects are fitted from the rows, the later ones from sums of what those leave.
FROM_ROWS = 2


def fit_nested(rows: DataFrame, inner: Column, effects: Sequence[Effect], inner_lams: Sequence[float],
               outer_lams: Sequence[float], target: str = "rating",
               store: Callable[[str, DataFrame], DataFrame] | None = None,
               inner_overrides: dict[int, dict[str, str]] | None = None) -> NestedFit:
    """Fit the inner model (rows where ``inner`` holds) and the outer model (all rows) together.

    The rows are read four times, however many effects there are: for the first effect, for
    the second, to sum what both leave per key of each later effect, and to count which keys
    of the later effects meet. No row carries a slot per lambda through a shuffle: the first
    effect joins as the sums it comes from, the large user table is joined once, to narrow
    rows, and the rest is summed before it is shuffled. That takes least when the rows of a
    user lie together in the stored table.
    """
    inner_overrides = inner_overrides or {}
    store = store or _materialize
    inner_lams = [float(v) for v in inner_lams]
    outer_lams = [float(v) for v in outer_lams]
    effects = list(effects)
    base = rows.select(target, *dict.fromkeys(e.key for e in effects), inner.alias("_in"))
    if not effects:
        stats = base.agg(F.avg(F.when(F.col("_in"), F.col(target))), F.count_if("_in"), F.avg(target),
                         F.count(F.lit(1))).first()
        return NestedFit(*stats, inner_lams, outer_lams, effects, [])

    # The first effect's plain sums also give both means; its residual sums follow as sum(r) - n * mu.
    first = effects[0]
    sums = store(f"{first.name}_sums", base.groupBy(first.key).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("_in").alias("n_in"),
        F.sum(F.when(F.col("_in"), F.col(target))).alias("_si"), F.sum(target).alias("_so")))
    stats = sums.agg(F.expr("try_divide(sum(_si), sum(n_in))"), F.coalesce(F.sum("n_in"), F.lit(0)),
                     F.expr("try_divide(sum(_so), sum(n))"), F.coalesce(F.sum("n"), F.lit(0))).first()
    mu_in, mu = _double(stats[0]), _double(stats[2])
    slots = [f"_si{s}" for s in range(len(inner_lams))] + [f"_so{s}" for s in range(len(outer_lams))]

    def inner_effect(e: Effect, s: int, total: str, n: str = "n_in") -> str:
        mean = f" / {n}" if inner_overrides.get(s, {}).get(e.name, e.shrink) == "mean" else ""
        return f"{total}{mean} / ({n} + {_double(inner_lams[s])})"

    def outer_effect(e: Effect, s: int, total: str, n: str = "n") -> str:
        return f"{total}{f' / {n}' if e.shrink == 'mean' else ''} / ({n} + {_double(outer_lams[s])})"

    def table(e: Effect, grouped: DataFrame, inner_total: Callable[[int], str], outer_total: Callable[[int], str]) -> DataFrame:
        """The effect of each key from its residual sums, a slot per lambda."""
        b_in = [f"CASE WHEN n_in > 0 THEN {inner_effect(e, s, inner_total(s))} END" for s in range(len(inner_lams))]
        b = [outer_effect(e, s, outer_total(s)) for s in range(len(outer_lams))]
        arrays = [F.expr(f"CAST(array({', '.join(x)}) AS array<double>) AS {name}") for name, x in (("b_in", b_in), ("b", b))]
        return store(e.name, grouped.select(e.key, "n", "n_in", *arrays))

    def sums_left(fitted: Sequence[Effect]) -> tuple[DataFrame, list[Column]]:
        """The rows with the first effect's sums and further effects, and the aggregates that count
        rows and sum what all of these leave."""
        names = [e.name for e in fitted]
        joined = _attach_nested(base, fitted, [tables[effects.index(e)] for e in fitted])
        joined = join_null_safe(joined, sums.select(
            first.key, F.col("n_in").alias("_first_n_in"), F.expr(f"_si - n_in * {mu_in} AS _first_in"),
            F.col("n").alias("_first_n"), F.expr(f"_so - n * {mu} AS _first_all")), [first.key], "left")
        inner_sums = [F.expr(f"sum(CASE WHEN _in THEN `{target}` - {mu_in} - {inner_effect(first, s, '_first_in', '_first_n_in')}"
                             f" - {_effects_sql(names, s, '_bi_')} END) AS _si{s}") for s in range(len(inner_lams))]
        outer_sums = [F.expr(f"sum(`{target}` - {mu} - {outer_effect(first, s, '_first_all', '_first_n')}"
                             f" - {_effects_sql(names, s)}) AS _so{s}") for s in range(len(outer_lams))]
        return joined, [F.count(F.lit(1)).alias("n"), F.count_if("_in").alias("n_in"), *inner_sums, *outer_sums]

    mixed = any(first.name in shrink for shrink in inner_overrides.values())
    tables = [table(first, sums, lambda s: f"(_si - n_in * {mu_in})", lambda s: f"(_so - n * {mu})")]
    for e in effects[1:FROM_ROWS]:
        joined, aggregates = sums_left([])
        tables.append(table(e, joined.groupBy(e.key).agg(*aggregates), "_si{}".format, "_so{}".format))
    later = effects[FROM_ROWS:]
    if not later:
        return NestedFit(*stats, inner_lams, outer_lams, effects, tables, mixed)

    # Sums per key of each later effect, and only counts per two keys that meet: few rows have slots.
    keys = list(dict.fromkeys(e.key for e in later))
    couples = [[F.col(a), F.col(b)] for i, a in enumerate(keys) for b in keys[i + 1:]]
    joined, aggregates = sums_left(effects[1:FROM_ROWS])
    left = joined.groupingSets([[F.col(k)] for k in keys], *keys).agg(F.grouping_id().alias("_level"), *aggregates)
    if couples:
        left = left.unionByName(base.groupingSets(couples, *keys).agg(
            F.grouping_id().alias("_level"), *aggregates[:2]), allowMissingColumns=True)
    left = store("residual_sums", left)

    def level(*wanted: str) -> DataFrame:
        """The stored rows that are grouped by just these keys."""
        return left.where(F.col("_level") == int("".join("01"[k not in wanted] for k in keys), 2))

    for i, e in enumerate(later):
        grouped = level(e.key).select(e.key, "n", "n_in", *slots)
        for earlier, fitted in zip(later[:i], tables[FROM_ROWS:]):
            own = [f"-n_in * _bi_{earlier.name}[{s}]" for s in range(len(inner_lams))] + [
                f"-n * _b_{earlier.name}[{s}]" for s in range(len(outer_lams))]
            met = level(e.key, earlier.key).select(*dict.fromkeys([e.key, earlier.key]), "n", "n_in")
            grouped = grouped.unionByName(_attach_nested(met, [earlier], [fitted]).groupBy(e.key).agg(
                F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("n_in"),
                *(F.expr(f"sum({value}) AS {slot}") for value, slot in zip(own, slots, strict=True))))
        if i:
            grouped = grouped.groupBy(e.key).agg(*(F.sum(c).alias(c) for c in ["n", "n_in", *slots]))
        tables.append(table(e, grouped, "_si{}".format, "_so{}".format))
    return NestedFit(*stats, inner_lams, outer_lams, effects, tables, mixed)
