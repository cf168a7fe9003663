"""Saved API payloads (JSON text in table rows) to flat tables.

Bodies are validated with ``try_parse_json`` so a truncated body is skipped
without failing its file.  The VARIANT value decides the shape (array or
object, where the record list sits); record fields are then read with
``from_json`` against a schema declared up front, which keeps each value's
own text: strings as given, other scalars and nested values as compact JSON
in their original key order.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotwise.functions.dates import find_date, first_non_empty
from lotwise.functions.ids import FILE_ID_RE
from lotwise.sources.sinks import pin

# Fields of one listing record, all kept as text.
LISTING_FIELDS = [
    "id", "numeroDolote", "nuContrato", "valor", "deContrato", "deLocalEndereco",
    "noCentralizadora", "sgUf", "coLeilao", "dataInicio", "dataFim", "dataInicioLance",
    "dataFimLance", "inicioLance", "fimLance", "dataDeLance", "dataResultado", "dataDivulgacao",
    "edital", "catalogo", "urlImagemCapa", "urlImagemFrente", "urlImagemFrenteP",
    "urlImagemVerso", "urlImagemVersoP", "arquivosPublicados",
]
# A listing saved as CSV.
SAVED_LISTING_SCHEMA = T.StructType(
    [T.StructField("source_uf", T.StringType()), T.StructField("source_codigo_cidade", T.StringType()),
     T.StructField("source_date", T.DateType())] + [T.StructField(f, T.StringType()) for f in LISTING_FIELDS])

# Keys searched, in order, for the record list of an object body.
LISTING_LIST_KEYS = ["lotes", "itens", "items", "data", "results"]
# A full page of the listing API; a shorter page is the last one.
LISTING_PAGE_SIZE = 81

LISTING_ITEM_COLUMNS = (["path", "page", "position", "fetched_at", "source_uf",
                         "source_codigo_cidade", "source_date"] + LISTING_FIELDS)

_LISTING_NAME = r"([A-Za-z]{2})_([^_/\\]+)_([0-9]{4}-[0-9]{2}-[0-9]{2})\.json$"
_RESULTS_NAME = (r"resultados_([A-Za-z]{2})_([^_/\\]+)_[0-9]{4}-[0-9]{2}-[0-9]{2}_"
                 r"[0-9]{4}-[0-9]{2}-[0-9]{2}\.json$")


def _base_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/\\]*)$", 1)


def _is_array(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>").isNotNull()


def _is_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def _starts(text: Column, ch: str) -> Column:
    """True when the text, after leading white space, starts with ``ch``."""
    return text.rlike("^(?U)\\s*" + re.escape(ch))


def listing_pages(listing_payloads: DataFrame) -> DataFrame:
    """One row per readable page with its object records (raw JSON text) in order.

    ``json_tuple`` reads the preferred list keys of an object body in one
    pass; ``from_json`` with string elements keeps each record's own JSON text.
    A body that is not valid JSON yields no row.
    """
    body = F.col("body")
    tuple_cols = [f"_k{i}" for i in range(len(LISTING_LIST_KEYS))]
    df = listing_payloads.select("path", "page", "fetched_at", "body",
                                 F.json_tuple(body, *LISTING_LIST_KEYS).alias(*tuple_cols))
    keys = F.json_object_keys(body)
    preferred = F.coalesce(*[F.when(_starts(F.col(c), "["), F.col(c)) for c in tuple_cols])
    # Rare fallback: the alphabetically first key that holds an array.
    # Keys are looked up in a map, as a key may hold dots or brackets.
    entries = F.map_entries(F.from_json(body, T.MapType(T.StringType(), T.StringType())))
    fallback = F.array_min(F.filter(entries, lambda e: _starts(e["value"], "[")))["value"]
    list_text = F.coalesce(preferred, fallback)
    from_object = F.coalesce(F.from_json(list_text, T.ArrayType(T.StringType())),
                             F.array().cast("array<string>"))
    records = (F.when(_starts(body, "["), F.from_json(body, T.ArrayType(T.StringType())))
               .when(_starts(body, "{") & keys.isNotNull(), from_object))
    return (df.select("path", "page", "fetched_at", records.alias("_t"))
            .where(F.col("_t").isNotNull())
            .select("path", "page", "fetched_at",
                    F.filter("_t", lambda e: _starts(e, "{")).alias("records")))


def unreadable_bodies(listing_payloads: DataFrame) -> DataFrame:
    """Count of bodies per path that are not valid JSON."""
    return (listing_payloads.groupBy("path")
            .agg(F.count_if(F.try_parse_json("body").isNull()).alias("unreadable_bodies")))


def _snapshot_columns() -> list[Column]:
    """City and date of a listing snapshot, read from its file name; null when it has another form."""
    name = _base_name(F.col("path"))
    uf, city, date = [F.nullif(F.regexp_extract(name, _LISTING_NAME, i), F.lit("")) for i in (1, 2, 3)]
    return [uf.alias("source_uf"), city.alias("source_codigo_cidade"),
            F.try_to_date(date, "yyyy-MM-dd").alias("source_date")]


def readable_snapshots(listing_payloads: DataFrame) -> DataFrame:
    """City and date of every listing snapshot with at least one valid JSON body."""
    return (listing_payloads.where(F.try_parse_json("body").isNotNull())
            .select(*_snapshot_columns()).distinct())


def listing_items(listing_payloads: DataFrame, more_fields: tuple[str, ...] = ()) -> DataFrame:
    """One flat row per listed record, pages cut at the first short page of each path.

    A page saved more than once counts once, as last fetched; equal times go to the
    greater body.  ``more_fields`` are further fields of the records, added as text.
    """
    # Grouped by path and page, so that a large snapshot file does not land in one task.
    payloads = (listing_payloads.where(F.try_parse_json("body").isNotNull()).groupBy("path", "page")
                .agg(F.max(F.struct("fetched_at", "body")).alias("newest"))
                .select("path", "page", "newest.*"))
    # Parsed pages are pinned: both the page cut and the records read them.
    pages = pin(listing_pages(payloads).withColumn("_n", F.size("records")))
    last = (pages.where(F.col("_n") < LISTING_PAGE_SIZE).groupBy("path")
            .agg(F.min("page").alias("_last_page")))
    kept = (pages.join(last, "path", "left")
            .where(F.col("_last_page").isNull() | (F.col("page") <= F.col("_last_page"))))
    fields = [*LISTING_FIELDS, *more_fields]
    schema = T.StructType([T.StructField(f, T.StringType(), True) for f in fields])
    rec = (kept.select("path", "page", "fetched_at",
                       F.posexplode("records").alias("position", "_rec"))
           # One parse per record, in its own projection, read by every field below.
           .withColumn("_parsed", F.from_json("_rec", schema)))
    parsed = F.col("_parsed")
    return rec.select(
        "path", "page", "position", "fetched_at", *_snapshot_columns(),
        *[parsed[f].alias(f) for f in fields],
    )


def stacked_listings(saved: DataFrame, items: DataFrame) -> DataFrame:
    """Listings saved as CSV above those read from JSON snapshots, told apart by ``origin``.

    Columns that a side lacks are null there, and so are empty texts on both sides.
    """
    names = ["path", "page", "position", "source_uf", "source_codigo_cidade", "source_date", *LISTING_FIELDS]
    texts = {f: F.nullif(F.col(f), F.lit("")) for f in ("source_uf", "source_codigo_cidade", *LISTING_FIELDS)}
    parts = [part.withColumns(texts).withColumn("origin", F.lit(origin))
             for origin, part in (("csv", saved), ("json", items.select(*names)))]
    return parts[0].unionByName(parts[1], allowMissingColumns=True).select("origin", *names)


def _vtext(v: Column, key: str) -> Column:
    return F.try_variant_get(v, f"$.{key}", "string")


def _file_list(auction: Column) -> Column:
    """arquivosPublicados as an array of VARIANT objects; a single-quoted text is decoded."""
    arr = F.try_variant_get(auction, "$.arquivosPublicados", "array<variant>")
    txt = F.try_variant_get(auction, "$.arquivosPublicados", "string")
    decoded = F.try_variant_get(F.try_parse_json(F.replace(txt, F.lit("'"), F.lit('"'))),
                                "$", "array<variant>")
    return F.coalesce(arr, decoded)


def published_files(result_payloads: DataFrame) -> DataFrame:
    """Every mention of a published file, with its auction's number, branch, dates and place."""
    v = F.try_parse_json("body")
    auctions = F.coalesce(F.try_variant_get(v, "$", "array<variant>"),
                          F.when(_is_object(v), F.array(v)))
    a = (result_payloads.select("path", F.posexplode(auctions).alias("apos", "a"))
         .where(_is_object(F.col("a"))))
    a = a.select("path", "apos", "a", F.posexplode(_file_list(F.col("a"))).alias("fpos", "f"))
    auc, f = F.col("a"), F.col("f")
    name = _base_name(F.col("path"))
    fid_src = first_non_empty(_vtext(f, "nome"), _vtext(f, "documento"), _vtext(f, "arquivo"))
    return a.select(
        F.regexp_substr(fid_src, F.lit(FILE_ID_RE)).alias("file_id"),
        first_non_empty(_vtext(f, "tipoArquivo"), _vtext(f, "tipo"), _vtext(f, "descricao"))
        .alias("tipo_arquivo"),
        F.coalesce(_vtext(auc, "coLeilao"), _vtext(auc, "co_leilao")).alias("co_leilao"),
        find_date(first_non_empty(_vtext(auc, "dtInicio"), _vtext(auc, "dataInicio"),
                                  _vtext(auc, "inicioLance"))).alias("dt_inicio"),
        find_date(first_non_empty(_vtext(auc, "dtFim"), _vtext(auc, "dataFim"),
                                  _vtext(auc, "fimLance"))).alias("dt_fim"),
        _vtext(auc, "codigoCentralizadora").alias("codigo_centralizadora"),
        _vtext(auc, "noUnidade").alias("no_unidade"),
        F.nullif(F.regexp_extract(name, _RESULTS_NAME, 1), F.lit("")).alias("uf"),
        F.nullif(F.regexp_extract(name, _RESULTS_NAME, 2), F.lit("")).alias("codigo_cidade"),
        F.col("path").alias("resultados_json_path"),
        "apos", "fpos",
    ).where(F.col("file_id").isNotNull())


def first_mentions(published: DataFrame) -> DataFrame:
    """The first mention of each file id, by path, auction position and file position."""
    order = F.struct("resultados_json_path", "apos", "fpos")
    cols = ["tipo_arquivo", "co_leilao", "dt_inicio", "dt_fim", "codigo_centralizadora",
            "no_unidade", "uf", "codigo_cidade", "resultados_json_path"]
    return (published.groupBy("file_id")
            .agg(F.min_by(F.struct(*cols), order).alias("r"))
            .select("file_id", *[F.col(f"r.{c}").alias(c) for c in cols]))


def auction_files_source(result_payloads: DataFrame) -> DataFrame:
    """One row per published file id with its auction's number, branch, dates and place."""
    return first_mentions(published_files(result_payloads))


FILE_REF_ID_KEYS = ["documento", "file_id", "arquivo", "nome"]
FILE_REF_NAME_KEYS = ["nome", "nomeArquivo", "tipoArquivo", "descricao", "tipo"]


def json_file_refs(result_payloads: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Distinct (file_id, file_name) of every object at any depth of the payloads.

    ``keys`` are columns of the payloads that each file is told apart by and keeps.

    Objects and arrays are opened one level at a time until none are left.  Each level is
    stored, so every body is parsed once and a level reads only what the last one left.
    """
    v = F.col("v")
    level = pin(result_payloads.select(*keys, F.try_parse_json("body").alias("v")).where(_is_object(v) | _is_array(v)))
    refs = _named_files(level, keys)
    while not level.isEmpty():
        inner = F.coalesce(F.try_variant_get(v, "$", "array<variant>"),
                           F.map_values(F.try_variant_get(v, "$", "map<string,variant>")))
        level = pin(level.select(*keys, F.explode(inner).alias("v")).where(_is_object(v) | _is_array(v)))
        refs = refs.union(_named_files(level, keys))
    return refs.distinct()


def _named_files(nodes: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """``keys``, file_id and file_name of those JSON objects that name a file."""
    v = F.col("v")
    fid = first_non_empty(*[_vtext(v, k) for k in FILE_REF_ID_KEYS])
    fname = first_non_empty(*[_vtext(v, k) for k in FILE_REF_NAME_KEYS])
    return (nodes.where(_is_object(v)).select(*keys, fid.alias("file_id"), fname.alias("file_name"))
            .where(F.col("file_id").rlike(r"^[0-9]{20,}$") & F.col("file_name").isNotNull()))
