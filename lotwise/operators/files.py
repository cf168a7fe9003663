"""The document store: which files each listed lot references, which are
stored and sound, and which still need downloading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions.dates import find_date, first_non_empty
from lotwise.functions.ids import file_id
from lotwise.functions.text import safe_name
from lotwise.sources.payloads import json_file_refs

PDF_MAGIC = b"%PDF"
# Type rank of a file when one id is referenced under several types.
TYPE_RANK = {"edital": 1, "catalogo": 2, "arquivo_publicado": 9}
OTHER_TYPE_RANK = 5


def _vtext(v, key):
    return F.try_variant_get(v, f"$.{key}", "string")


def published_files(text_col):
    """arquivosPublicados text as an array of objects: JSON, or single-quoted JSON."""
    direct = F.try_variant_get(F.try_parse_json(text_col), "$", "array<variant>")
    quoted = F.try_variant_get(F.try_parse_json(F.replace(text_col, F.lit("'"), F.lit('"'))),
                               "$", "array<variant>")
    return F.coalesce(direct, quoted)


def lot_file_refs(items: DataFrame) -> DataFrame:
    """Distinct (tipo, file_id) referenced by each listing row."""
    pub = F.transform(published_files(F.col("arquivosPublicados")), lambda o: F.struct(
        F.coalesce(first_non_empty(_vtext(o, "tipoArquivo"), _vtext(o, "tipo"),
                                   _vtext(o, "descricao")), F.lit("arquivo_publicado")).alias("tipo"),
        first_non_empty(_vtext(o, "nome"), _vtext(o, "id"), _vtext(o, "arquivo")).alias("file_id")))
    fixed = F.array(
        F.struct(F.lit("edital").alias("tipo"), F.when(F.col("edital") != "", F.col("edital")).alias("file_id")),
        F.struct(F.lit("catalogo").alias("tipo"), F.when(F.col("catalogo") != "", F.col("catalogo")).alias("file_id")))
    empty = F.array().cast("array<struct<tipo:string,file_id:string>>")
    refs = F.concat(fixed, F.coalesce(pub, empty))
    return (items.select("path", "page", "position", "numeroDolote", "nuContrato",
                         F.inline(F.array_distinct(F.filter(refs, lambda r: r["file_id"].isNotNull()))))
            .select("path", "page", "position", "numeroDolote", "nuContrato", "tipo", "file_id"))


def stored_pdf_names(stored_files: DataFrame, backslashes: bool = True) -> DataFrame:
    """Per stored '.pdf' file: its name without the suffix (the file id), length, PDF check."""
    path = F.replace(F.col("path"), F.lit("\\"), F.lit("/")) if backslashes else F.col("path")
    is_pdf = (F.col("length") > 0) & (F.substring(F.col("head"), 1, 4) == F.lit(PDF_MAGIC))
    return stored_files.select(
        F.regexp_extract(path, r"/([^/]*)\.pdf$", 1).alias("_name"),
        path.rlike(r"/[^/]*\.pdf$").alias("_ok"), "length", is_pdf.alias("is_pdf"))


def _stored_ok(stored_files: DataFrame, backslashes: bool) -> DataFrame:
    s = stored_pdf_names(stored_files, backslashes).where(F.col("_ok"))
    return s.groupBy(F.col("_name").alias("file_id")).agg(F.max("is_pdf").alias("_done"))


def extract_history(refs: DataFrame, items: DataFrame, stored_files: DataFrame) -> DataFrame:
    """Lot-to-file map of listed lots with place, period, storage path and download state."""
    dates = items.select(
        "path", "page", "position", "source_uf", "source_codigo_cidade",
        find_date(first_non_empty(F.col("dataInicio"), F.col("dataInicioLance"), F.col("inicioLance")))
        .alias("data_inicio"),
        find_date(first_non_empty(F.col("dataFim"), F.col("dataFimLance"), F.col("fimLance")))
        .alias("data_fim"))
    j = refs.join(dates, ["path", "page", "position"])
    rows = j.select(F.col("source_uf").alias("uf"), F.col("source_codigo_cidade").alias("codigo_cidade"),
                    "data_inicio", "data_fim", F.col("numeroDolote").alias("lote"),
                    F.col("nuContrato").alias("contrato"), "tipo", "file_id").distinct()
    done = _stored_ok(stored_files, backslashes=False)
    return (rows.join(done, "file_id", "left").select(
        "uf", "codigo_cidade", "data_inicio", "data_fim", "lote", "contrato", "tipo", "file_id",
        F.coalesce(F.col("_done"), F.lit(False)).alias("download_ok"),
        F.concat(F.lit("pdf/"), safe_name(F.col("tipo")), F.lit("/"), F.col("file_id"),
                 F.lit(".pdf")).alias("path")))


def type_rank(tipo):
    expr = None
    for name, r in TYPE_RANK.items():
        expr = F.when(tipo == name, r) if expr is None else expr.when(tipo == name, r)
    return expr.otherwise(OTHER_TYPE_RANK)


def unique_files(file_map: DataFrame) -> DataFrame:
    """One row per file id: most authoritative type, then a successful download."""
    order = F.struct(type_rank(F.col("tipo")),
                     F.when(F.col("download_ok") == F.lit(True), 0)
                     .when(F.col("download_ok") == F.lit(False), 1).otherwise(2),
                     F.col("path").isNull(), "path", F.col("tipo").isNull(), "tipo")
    return (file_map.where(F.col("file_id").isNotNull()).groupBy("file_id")
            .agg(F.min_by(F.struct("tipo", "download_ok", "path"), order).alias("r"))
            .select("r.tipo", "file_id", "r.download_ok", "r.path"))


def file_audit(file_map: DataFrame, stored_files: DataFrame) -> DataFrame:
    pairs = file_map.where(F.col("file_id").isNotNull()).select("file_id", "path").distinct()
    s = stored_pdf_names(stored_files).where(F.col("_ok")).groupBy(F.col("_name").alias("file_id")).agg(
        F.max("length").alias("size_bytes"), F.max(F.col("length") > 0).alias("_nonempty"),
        F.max("is_pdf").alias("is_pdf"))
    j = pairs.join(s, "file_id", "left")
    exists = F.col("size_bytes").isNotNull()
    return j.select(
        "file_id", "path", exists.alias("exists"), "size_bytes",
        F.coalesce(F.col("is_pdf"), F.lit(False)).alias("is_pdf"),
        F.when(~exists, "missing").when(~F.col("_nonempty"), "empty")
        .when(~F.col("is_pdf"), "not_pdf").otherwise("ok").alias("status"))


def pending_files(file_map: DataFrame, auction_files: DataFrame, stored_files: DataFrame) -> DataFrame:
    listing = (file_map.where(F.col("file_id").isNotNull()).select("file_id").distinct()
               .withColumn("_l", F.lit(True)))
    results = (auction_files.where(F.col("file_id").isNotNull()).select("file_id").distinct()
               .withColumn("_r", F.lit(True)))
    refs = listing.join(results, "file_id", "full")
    done = _stored_ok(stored_files, backslashes=True).where(F.col("_done"))
    return (refs.join(done, "file_id", "left_anti").select(
        "file_id", F.when(F.col("_l") & F.col("_r"), "both").when(F.col("_l"), "listing")
        .otherwise("results").alias("referenced_by")))


# Name of a saved results answer: state, city and the days it covers.
RESULTS_ANSWER = r"resultados_([A-Za-z]{2})_([^_/\\]+)_([0-9-]{10})_([0-9-]{10})\.json$"


def city_status(cities: DataFrame, result_payloads: DataFrame, download_log: DataFrame) -> DataFrame:
    """How far the results of each city were fetched.

    An answer covers one period of days.  It is good when some saved copy of it is valid
    JSON.  ``status`` is 'missing' without any answer, 'broken' when none is good,
    'partial' when some are, else 'ok'.  Files count once each, as stored when any try
    succeeded.  Cities outside the city list are reported too, without a name.
    """
    part = lambda i: F.regexp_extract("path", RESULTS_ANSWER, i)
    answers = (result_payloads.where(F.col("path").rlike(RESULTS_ANSWER))
               .select(part(2).alias("codigo_cidade"), part(3).alias("first"), part(4).alias("last"),
                       F.try_parse_json("body").isNotNull().alias("good"))
               .groupBy("codigo_cidade", "first", "last").agg(F.max("good").alias("good"))
               .groupBy("codigo_cidade").agg(F.count("*").alias("answers"), F.count_if("good").alias("good_answers"),
                                             F.max(F.when(F.col("good"), F.col("last"))).alias("fetched_to")))
    files = (download_log.where("file_id is not null and codigo_cidade is not null")
             .groupBy("codigo_cidade", "file_id").agg(F.max("download_ok").alias("stored"))
             .groupBy("codigo_cidade").agg(F.count("*").alias("files"), F.count_if("stored").alias("files_stored")))
    counts = ["answers", "good_answers", "files", "files_stored"]
    joined = (cities.select(F.col("codigo").alias("codigo_cidade"), "nome", "uf")
              .join(answers, "codigo_cidade", "full").join(files, "codigo_cidade", "full").fillna(0, counts))
    status = (F.when(F.col("answers") == 0, "missing").when(F.col("good_answers") == 0, "broken")
              .when(F.col("good_answers") < F.col("answers"), "partial").otherwise("ok"))
    return joined.select("codigo_cidade", "nome", "uf", status.alias("status"), *counts,
                         F.try_to_date("fetched_to", "yyyy-MM-dd").alias("fetched_to"))


RUN = ["data_inicio", "data_fim"]
#: Name of a results answer as a download run saves it.
RUN_ANSWER = r"(?:^|[/\\])resultados_[A-Za-z]{2}_([^_/\\]+)_([0-9]{4}-[0-9]{2}-[0-9]{2})_([0-9]{4}-[0-9]{2}-[0-9]{2})\.json$"


def run_answers(result_payloads: DataFrame) -> DataFrame:
    """(data_inicio, data_fim, codigo_cidade, body) of each answer that a download run saved.

    A run is a search window, which the file names hold; answers under other names, or with
    days that do not exist, belong to no run.
    """
    part = lambda i: F.regexp_extract("path", RUN_ANSWER, i)
    day = lambda i: F.try_to_date(part(i), "yyyy-MM-dd")
    return result_payloads.select(day(2).alias("data_inicio"), day(3).alias("data_fim"),
                                  part(1).alias("codigo_cidade"), "body").dropna(subset=RUN)


def run_files(answers: DataFrame, download_log: DataFrame) -> DataFrame:
    """The files that each city's answers of a run name, with ``state`` downloaded, failed or not_tried.

    A file counts as downloaded when any try in any run succeeded.
    """
    city = (*RUN, "codigo_cidade")
    tries = (download_log.select(file_id(F.col("file_id")).alias("file_id"), "download_ok").where("file_id is not null")
             .groupBy("file_id").agg(F.coalesce(F.max("download_ok"), F.lit(False)).alias("_ok")))
    state = F.when(F.col("_ok"), "downloaded").when(~F.col("_ok"), "failed").otherwise("not_tried")
    return (json_file_refs(answers, city).select(*city, "file_id").distinct()
            .join(tries, "file_id", "left").select(*city, "file_id", state.alias("state")))


def run_status(answers: DataFrame, files: DataFrame, cities: DataFrame) -> DataFrame:
    """For each run and city: whether its results were fetched, and how many of its files arrived.

    Every city of the list is expected in every run, so those never asked show as well.
    """
    city = [*RUN, "codigo_cidade"]
    fetched = answers.groupBy(*city).agg(F.max(F.try_parse_json("body").isNotNull()).alias("_good"))
    # One row with all search windows; each city gets a row for each of them.
    runs = answers.agg(F.collect_set(F.struct(*RUN)).alias("_runs"))
    expected = (cities.select(F.col("codigo").alias("codigo_cidade")).join(F.broadcast(runs))
                .select("codigo_cidade", F.inline("_runs")))
    states = ["downloaded", "failed", "not_tried"]
    arrived = files.groupBy(*city).agg(F.count("*").alias("files"), *[
        F.count_if(F.col("state") == s).alias(s) for s in states])
    place = cities.select(F.col("codigo").alias("codigo_cidade"), "uf", F.col("nome").alias("cidade"))
    status = F.when(F.col("_good"), "ok").when(~F.col("_good"), "error").otherwise("not fetched")
    return (expected.join(fetched, city, "full").join(arrived, city, "left").fillna(0, ["files", *states])
            .join(place, "codigo_cidade", "left")
            .select(*city, "uf", "cidade", status.alias("status"), "files", *states))
