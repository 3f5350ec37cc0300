"""Versioned derived-field models.

A field model is a named, versioned rule that turns permit columns into one or
more output columns.  Several versions of a field can be active at once; a
*model combination* picks one active version per field, and its label
(``field=v0_0_2;...``) identifies the combination in stored tables.

Every model returns Spark ``Column`` expressions rather than a new DataFrame,
so all active versions of all fields are computed in one projection of one
scan, and aligning the fields of a combination needs no join.

A *table model* is a version that cannot judge a record by itself, for example
one that needs the median of its file.  It receives the whole permit table, or as a
pandas function the whole table of each file, and its outputs are joined to the
records before the projection.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brickyard.functions import fields as rules

FieldModel = Callable[[list[str]], dict[str, Column]]
TableModel = Callable[[DataFrame, list[str]], DataFrame]

# field name -> version -> model
FIELD_MODELS: dict[str, dict[str, FieldModel]] = {}

# (field name, version) -> model; its field model only names the joined columns
TABLE_MODELS: dict[tuple[str, str], TableModel] = {}

# The derived fields that take part in model combinations, in label order.
COMBINATION_FIELDS = ["jurisdiction", "permit_dwellings", "permit_month", "unit_group"]


def field_model(field: str, version: str):
    """Register ``fn(columns) -> {output name: Column}`` as a version of a field."""
    def register(fn: FieldModel) -> FieldModel:
        FIELD_MODELS.setdefault(field, {})[version] = fn
        return fn
    return register


@field_model("jurisdiction", "v0.0.2")
def _jurisdiction_v0_0_2(columns: list[str]) -> dict[str, Column]:
    return rules.jurisdiction_columns(columns)


@field_model("permit_dwellings", "v0.0.2")
def _dwellings_v0_0_2(columns: list[str]) -> dict[str, Column]:
    return {"permit_dwellings": rules.permit_dwellings("PMT_UNITS")}


@field_model("permit_month", "v0.0.2")
def _month_v0_0_2(columns: list[str], mode: str = "coerce") -> dict[str, Column]:
    return {"permit_month": rules.permit_month("PMT_DATE", mode)}


@field_model("unit_group", "v0.0.2")
def _unit_group_v0_0_2(columns: list[str]) -> dict[str, Column]:
    return {"unit_group": rules.unit_group("PMT_UNITS")}


def pandas_field_model(field: str, version: str, fn, inputs: list[str], outputs: list[str]) -> FieldModel:
    """Register a pandas ``DataFrame -> DataFrame`` function as a version of a field.

    ``fn`` receives a batch of rows with the ``inputs`` columns and returns
    the ``outputs`` columns (strings) for the same rows in the same order.
    It runs as an Arrow-batched pandas UDF returning a struct, so it still
    takes part in the single projection with the other field models.
    """
    struct = ", ".join(f"`{o}` string" for o in outputs)

    def run(batch: pd.DataFrame) -> pd.DataFrame:
        out = fn(batch.reset_index(drop=True))
        return pd.DataFrame({o: out[o].astype("object").where(out[o].notna(), None) for o in outputs})

    udf = F.pandas_udf(run, returnType=struct)

    def model(columns: list[str]) -> dict[str, Column]:
        value = udf(F.struct(*[F.col(c) for c in inputs]))
        return {o: value[o] for o in outputs}

    return field_model(field, version)(model)


def table_model(field: str, version: str, outputs: list[str]):
    """Register ``fn(permits, keys) -> DataFrame`` of the keys and ``outputs``, one row per record, as a version of a field."""
    def register(fn: TableModel) -> TableModel:
        TABLE_MODELS[field, version] = fn
        field_model(field, version)(lambda columns: {o: F.col(f"`{field}@{version}@{o}`") for o in outputs})
        return fn
    return register


def pandas_table_model(field: str, version: str, fn, inputs: list[str], outputs: list[str]) -> TableModel:
    """Register a pandas ``DataFrame -> DataFrame`` function that sees all records of a file at once.

    ``fn`` receives the ``inputs`` columns of one partition (the first key), ordered by the other keys, and returns the
    ``outputs`` columns (strings) for the same rows in the same order.  A partition must fit into the memory of a
    task; a rule for larger ones can be a :func:`table_model` of Spark windows.
    """
    def run(permits: DataFrame, keys: list[str]) -> DataFrame:
        def apply(table: pd.DataFrame) -> pd.DataFrame:
            table = table.sort_values(keys[1:], ignore_index=True)
            out = fn(table[inputs])
            values = {o: out[o].astype("object").where(out[o].notna(), None).to_numpy() for o in outputs}
            return table[keys].assign(**values)

        fields = [f"`{k}` {permits.schema[k].dataType.simpleString()}" for k in keys] + [f"`{o}` string" for o in outputs]
        return permits.select(*dict.fromkeys([*keys, *inputs])).groupBy(keys[0]).applyInPandas(apply, ", ".join(fields))

    return table_model(field, version, outputs)(run)


def with_table_models(permits: DataFrame, versions: Iterable[tuple[str, str]], keys: list[str]) -> DataFrame:
    """``permits`` with the outputs of those versions that are table models joined on the keys."""
    out = permits
    for field, version in versions:
        if (field, version) in TABLE_MODELS:
            result = TABLE_MODELS[field, version](permits, keys)
            named = result.select(*keys, *[F.col(f"`{c}`").alias(f"{field}@{version}@{c}") for c in result.columns if c not in keys])
            out = out.join(named, keys, "left")
    return out


def output_names(field: str, version: str) -> list[str]:
    """Output column names of a field model (probed on an input with every column)."""
    return list(model_for(field, version)(["SITE_STATE_FIPS", "SITE_CNTY_FIPS"]).keys())


def model_for(field: str, version: str) -> FieldModel:
    try:
        return FIELD_MODELS[field][version]
    except KeyError:
        raise KeyError(f"no model registered for field {field!r} version {version!r}") from None


def version_tag(version: str) -> str:
    """``v0.0.2`` -> ``v0_0_2``, as used in combination labels."""
    return version.replace(".", "_")


def combination_label(choice: dict[str, str]) -> str:
    return ";".join(f"{f}={version_tag(choice[f])}" for f in sorted(choice))


def active_versions(model_versions: DataFrame, fields: list[str] | None = None) -> dict[str, list[str]]:
    """Active versions per field from a ``(field_name, version, active)`` control table.

    The control table holds a handful of rows per field, so it is read to the
    driver to plan the projection.
    """
    fields = fields or COMBINATION_FIELDS
    rows = (model_versions.where(F.col("active") & F.col("field_name").isin(fields))
            .select("field_name", "version").distinct().collect())
    out: dict[str, list[str]] = {f: [] for f in fields}
    for r in rows:
        out[r["field_name"]].append(r["version"])
    return {f: sorted(v) for f, v in out.items()}


def combinations(active: dict[str, list[str]]) -> list[dict[str, str]]:
    """Cartesian product of active versions; a field without one gives none."""
    fields = sorted(active)
    if any(not active[f] for f in fields):
        return []
    return [dict(zip(fields, choice)) for choice in itertools.product(*(active[f] for f in fields))]


def _versions(active: dict[str, list[str]]) -> list[tuple[str, str]]:
    return [(f, v) for f in sorted(active) for v in active[f]]


def versioned_columns(columns: list[str], active: dict[str, list[str]]) -> dict[tuple[str, str], dict[str, Column]]:
    """(field, version) -> {output name: Column} for every active version."""
    return {(f, v): model_for(f, v)(columns) for f, v in _versions(active)}


def apply_versioned_models(permits: DataFrame, active: dict[str, list[str]],
                           keys: list[str]) -> DataFrame:
    """One row per record and active field version, outputs as a string map.

    All versions are computed in one projection; ``explode`` then stacks them,
    so the plan has no shuffle but for table models.
    """
    permits = with_table_models(permits, _versions(active), keys)
    per_version = versioned_columns(permits.columns, active)
    if not per_version:
        return permits.select(*keys).where(F.lit(False)).select(
            *keys, F.lit(None).cast("string").alias("field_name"),
            F.lit(None).cast("string").alias("version"),
            F.create_map().cast("map<string,string>").alias("outputs"))
    entries = []
    for (field, version), outs in per_version.items():
        kv = []
        for name, c in outs.items():
            kv += [F.lit(name), c.cast("string")]
        entries.append(F.struct(F.lit(field).alias("field_name"), F.lit(version).alias("version"),
                                F.create_map(*kv).alias("outputs")))
    return permits.select(*keys, F.inline(F.array(*entries)))


def derived_table(permits: DataFrame, field: str, version: str, keys: list[str]) -> DataFrame:
    """The derived table of one field version: keys, outputs, ``<field>_version``."""
    permits = with_table_models(permits, [(field, version)], keys)
    outs = model_for(field, version)(permits.columns)
    return permits.select(*keys, *[c.alias(n) for n, c in outs.items()],
                          F.lit(version).alias(f"{field}_version"))


def aligned_fields(permits: DataFrame, active: dict[str, list[str]], keys: list[str]) -> DataFrame:
    """Fields of every model combination side by side, one row per record and combination.

    Output: keys, model_combo, the output columns that all active versions of a
    field have, and one ``<field>_version`` column per field.
    """
    combos = combinations(active)
    fields = sorted(active)
    names = {f: [n for n in output_names(f, (active[f] or sorted(FIELD_MODELS[f]))[0])
                 if all(n in output_names(f, v) for v in active[f])] for f in fields}
    version_cols = [f"{f}_version" for f in fields]
    if not combos:
        return permits.select(*keys).where(F.lit(False)).select(
            *keys, F.lit(None).cast("string").alias("model_combo"),
            *[F.lit(None).cast("string").alias(n) for n in [*itertools.chain(*names.values()), *version_cols]])
    permits = with_table_models(permits, _versions(active), keys)
    per_version = versioned_columns(permits.columns, active)

    def combo_columns(choice: dict[str, str]) -> list[Column]:
        cols = [F.lit(combination_label(choice)).alias("model_combo")]
        for f in fields:
            cols += [per_version[f, choice[f]][n].alias(n) for n in names[f]]
        cols += [F.lit(choice[f]).alias(f"{f}_version") for f in fields]
        return cols

    if len(combos) == 1:
        return permits.select(*keys, *combo_columns(combos[0]))
    # Compute each version once, then pick per combination by name.
    base_cols = [outs[n].cast("string").alias(f"{f}@{v}@{n}") for (f, v), outs in per_version.items() for n in names[f]]
    base = permits.select(*keys, *base_cols)
    structs = []
    for choice in combos:
        parts = [F.lit(combination_label(choice)).alias("model_combo")]
        for f in fields:
            parts += [F.col(f"`{f}@{choice[f]}@{n}`").alias(n) for n in names[f]]
        parts += [F.lit(choice[f]).alias(f"{f}_version") for f in fields]
        structs.append(F.struct(*parts))
    return base.select(*keys, F.inline(F.array(*structs)))


def align_tables(tables: list[DataFrame], keys: list[str]) -> DataFrame:
    """Inner equi-join of derived tables on the row key.

    Each input is shuffled once on the key; the following sort-merge joins
    reuse that partitioning.  Keys are unique per table, so there is no
    fan-out and no skew.
    """
    out = tables[0]
    for t in tables[1:]:
        out = out.join(t, keys, "inner")
    return out
