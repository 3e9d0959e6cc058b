"""Ready-made jobs over a folder of Parquet tables.

Each function takes a session and the folder that holds the staging tables
(``<folder>/<table>.parquet``), runs one job over the whole tables and
returns its result as a DataFrame.  Jobs that load the warehouse write
under a fresh folder inside the session's shared checkpoint folder and
return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.plans import appointments as appts
from medlake import codes as C
from medlake.functions.dates import parse_dmy
from medlake.plans import (emergency, emergency_indicators, hours, laboratory, morbidity, noshow, noshow_model, outpatient,
                           patient_history, patients, persons, privacy, procedures, productivity, quality, scoring, staging, surgery, warehouse)
from medlake.plans.emergency_returns import emergency_returns as find_returns
from medlake.session import new_work_dir, shared_dir
from medlake.sources.periods import month_of
from medlake.sources.tables import Tables, stream_table
from medlake.streaming import attention_days

#: Fixed run time of the ready-made jobs, so that reruns are comparable.
RUN_TS = dt.datetime(2026, 1, 5, 10, 0, 0)


def _wh(spark: SparkSession, name: str) -> tuple[str, str]:
    root = new_work_dir(spark, name)
    return f"{root}/{name}", f"{root}/load_log"


# Outpatient visits ---------------------------------------------------------

def classify_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly visit classification, loaded by month with a load log."""
    t = Tables(spark, folder)
    fact = outpatient.classify_visits(t.visits, t.diagnoses, t.crosswalk)
    target, log = _wh(spark, "visit_classification")
    return warehouse.load_periods(spark, fact, target, "visit_classification", log, RUN_TS)


def classify_visits_v1(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return outpatient.classify_visits_v1(t.visits, t.diagnoses, t.crosswalk)


def countable_visits(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return outpatient.countable_visits(
        outpatient.classify_visits(t.visits, t.diagnoses, t.crosswalk))


def primary_diagnosis_visits(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return outpatient.primary_diagnosis_visits(t.visits, t.diagnoses)


def crosswalk_visits(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return outpatient.crosswalk_visits(t.visits, t.crosswalk)


def max_diagnosis_ordinal(spark: SparkSession, folder: str) -> DataFrame:
    return outpatient.max_diagnosis_ordinal(Tables(spark, folder).diagnoses)


def zonly_encounters(spark: SparkSession, folder: str) -> DataFrame:
    return outpatient.zonly_encounters(Tables(spark, folder).diagnoses)


def noshow_diagnosis_lines(spark: SparkSession, folder: str) -> DataFrame:
    return outpatient.noshow_diagnosis_lines(Tables(spark, folder).diagnoses)


def distinct_diagnoses(spark: SparkSession, folder: str) -> DataFrame:
    return outpatient.distinct_diagnoses(Tables(spark, folder).diagnoses)


def diagnoses_in_visit_period(spark: SparkSession, folder: str) -> DataFrame:
    """Diagnosis lines moved to their visit's month, loaded by month."""
    t = Tables(spark, folder)
    fact = outpatient.diagnoses_in_visit_period(t.diagnoses, t.visits)
    target, _ = _wh(spark, "visit_diagnoses")
    return warehouse.load_periods(spark, fact, target, "visit_diagnoses", None, RUN_TS)


def derive_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Crosswalk dimensions, each fully replaced on every run."""
    dims = outpatient.derive_dimensions(Tables(spark, folder).crosswalk)
    target = f"{new_work_dir(spark, 'dimensions')}/dimensions"
    dims.write.mode("overwrite").partitionBy("dimension").parquet(target)
    return spark.read.parquet(target).select("dimension", "code", "label")


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return outpatient.specialty_keys(Tables(spark, folder).crosswalk)


def refresh_recent(spark: SparkSession, folder: str) -> DataFrame:
    """Restate the two closed months before 2025-03-10 of the visit classification."""
    t = Tables(spark, folder)
    target, log = _wh(spark, "visit_classification")
    return warehouse.restate_recent(
        spark, lambda recent: outpatient.classify_visits(t.visits.where(recent), t.diagnoses.where(recent), t.crosswalk),
        target, "visit_classification", log, as_of="2025-03-10", n=2,
        include_current=False, run_ts=RUN_TS)


def refresh_warehouse(spark: SparkSession, folder: str, root: str, as_of: str, n: int | None = None,
                      run_ts: dt.datetime | None = None) -> DataFrame:
    """Load the closed months before ``as_of`` (the last ``n``, or all) into the warehouse at ``root``.

    Returns one row per fact with its status, the months replaced and any error.
    """
    t = Tables(spark, folder)

    def visits(wanted):
        # Rows of a visit group share their date and diagnoses count in their own month, so whole days and
        # the months of their visits are all that is needed.  A calendar has few of either: no table is shuffled.
        days = t.visits.where(wanted).select("fecha_atencion").distinct()
        of_days = t.visits.join(F.broadcast(days), "fecha_atencion", "left_semi")
        months = of_days.select("periodo").distinct()
        return outpatient.classify_visits(of_days, t.diagnoses.join(F.broadcast(months), "periodo", "left_semi"), t.crosswalk)

    return warehouse.refresh_warehouse(spark, root, {
        "classify_visits": visits,
        "appointment_waits": lambda _: appts.appointment_waits(t.appointments, t.crosswalk),
        "effective_hours": lambda _: hours.effective_hours(t.shifts, t.appointments, t.staff, t.crosswalk),
        "emergency_attentions": lambda _: emergency.emergency_attentions(
            t.attentions, t.admissions, t.movements, t.emergency_diagnoses, t.emergency_crosswalk),
    }, as_of, n, run_ts)


def load_log(spark: SparkSession, folder: str) -> DataFrame:
    """The load log of a visit-classification run over all months."""
    from medlake.sources.load_log import read_log
    t = Tables(spark, folder)
    fact = outpatient.classify_visits(t.visits, t.diagnoses, t.crosswalk)
    target, log = _wh(spark, "visit_classification")
    warehouse.load_periods(spark, fact, target, "visit_classification", log, RUN_TS)
    return read_log(spark, log)


# Appointments --------------------------------------------------------------

def appointment_waits(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly appointment fact with waits and bands, loaded by month with a load log."""
    t = Tables(spark, folder)
    fact = appts.appointment_waits(t.appointments, t.crosswalk)
    target, log = _wh(spark, "appointment_waits")
    return warehouse.load_periods(spark, fact, target, "appointment_waits", log, RUN_TS)


def monthly_appointment_load(spark: SparkSession, folder: str,
                             first: str = "202403", last: str = "202406") -> DataFrame:
    """Backfill of the appointment fact for months ``first`` to ``last``, whole months."""
    from medlake.sources.sinks import month_range
    t = Tables(spark, folder)
    months = month_range(first, last)
    fact = appts.appointment_waits(t.appointments, t.crosswalk)
    target, log = _wh(spark, "appointment_waits")
    return warehouse.load_periods(spark, fact, target, "appointment_waits", log, RUN_TS,
                                  periods=months)


def booked_consultations(spark: SparkSession, folder: str) -> DataFrame:
    """Booked consultations of the main origins, loaded by month."""
    fact = appts.booked_consultations(Tables(spark, folder).appointments)
    target, _ = _wh(spark, "booked_consultations")
    return warehouse.load_periods(spark, fact, target, "booked_consultations", None, RUN_TS)


def attended_per_shift(spark: SparkSession, folder: str) -> DataFrame:
    return appts.attended_per_shift(Tables(spark, folder).appointments)


def life_stage(spark: SparkSession, folder: str) -> DataFrame:
    return appts.life_stages(Tables(spark, folder).appointments)


def decode_codes(spark: SparkSession, folder: str) -> DataFrame:
    return appts.decode_labels(Tables(spark, folder).appointments)


def format_datetimes(spark: SparkSession, folder: str) -> DataFrame:
    return appts.report_datetimes(Tables(spark, folder).appointments)


# Staff hours ---------------------------------------------------------------

def shift_hours(spark: SparkSession, folder: str) -> DataFrame:
    return hours.shift_lengths(Tables(spark, folder).shifts)


def effective_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Physician effective hours, loaded by month with a load log."""
    t = Tables(spark, folder)
    fact = hours.effective_hours(t.shifts, t.appointments, t.staff, t.crosswalk)
    target, log = _wh(spark, "effective_hours")
    return warehouse.load_periods(spark, fact, target, "effective_hours", log, RUN_TS)


def effective_hours_nonmedical(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return hours.effective_hours_nonmedical(t.shifts, t.appointments, t.staff, t.crosswalk)


def effective_hours_attended(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return hours.effective_hours_attended(t.shifts, t.appointments, t.staff, t.crosswalk)


def scheduled_hours(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return hours.scheduled_hours(t.shifts, t.staff, t.crosswalk)


def scheduled_hours_nonmedical(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return hours.scheduled_hours_nonmedical(t.shifts, t.staff)


def shift_staff_group(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return hours.shift_staff_group(t.shifts, t.staff)


def backfill_schedules(spark: SparkSession, folder: str, start: str = "2024-02-10",
                       end: str = "2024-05-20") -> DataFrame:
    """Stage shifts of every month touched by ``start``..``end`` into month partitions."""
    from medlake.sources.sinks import backfill
    from medlake.sources.tables import period_filter, read_partitioned
    shifts = Tables(spark, folder).shifts
    target, _ = _wh(spark, "schedules")
    months = backfill(shifts, target, "properfec", start, end)
    return (read_partitioned(spark, target, shifts.schema)
            .where(period_filter(months)).select(*shifts.columns))


# Emergency care ------------------------------------------------------------

def emergency_attentions(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly emergency attention fact, loaded by month with a load log."""
    t = Tables(spark, folder)
    fact = emergency.emergency_attentions(t.attentions, t.admissions, t.movements,
                                          t.emergency_diagnoses, t.emergency_crosswalk)
    target, log = _wh(spark, "emergency_attentions")
    return warehouse.load_periods(spark, fact, target, "emergency_attentions", log, RUN_TS)


def emergency_attentions_all_periods(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return emergency.emergency_attentions(t.attentions, t.admissions, t.movements,
                                          t.emergency_diagnoses, t.emergency_crosswalk,
                                          all_periods=True)


def emergency_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Observation-room stays, loaded by month with a load log."""
    t = Tables(spark, folder)
    fact = emergency.emergency_stays(t.admissions, t.attentions, t.emergency_diagnoses,
                                     t.emergency_crosswalk)
    target, log = _wh(spark, "emergency_stays")
    return warehouse.load_periods(spark, fact, target, "emergency_stays", log, RUN_TS)


def emergency_stays_any_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return emergency.emergency_stays_any_diagnosis(t.admissions, t.attentions,
                                                   t.emergency_diagnoses, t.emergency_crosswalk)


def last_primary_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return emergency.last_primary_diagnosis(t.admissions, t.attentions, t.emergency_diagnoses)


def first_attention(spark: SparkSession, folder: str) -> DataFrame:
    return emergency.first_attention(Tables(spark, folder).attentions)


def parse_admission_times(spark: SparkSession, folder: str) -> DataFrame:
    return emergency.parse_admission_times(Tables(spark, folder).admissions)


def admissions_with_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return emergency.admissions_with_diagnosis(t.admissions, t.emergency_diagnoses)


def admissions_without_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return emergency.admissions_without_diagnosis(t.admissions, t.emergency_diagnoses)


def emergency_units_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return emergency.emergency_units_by_year(Tables(spark, folder).admissions)


# No-show model -------------------------------------------------------------

def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return noshow.clean_features(Tables(spark, folder).noshow_features)


def _split(spark: SparkSession, folder: str) -> DataFrame:
    """The clean rows split 80/20, checkpointed: training reads them many times."""
    shared_dir(spark)
    return noshow.stratified_split(_clean(spark, folder), 0.2, 42).checkpoint()


def balanced_sample(spark: SparkSession, folder: str, n: int = 200_000,
                    seed: int = 42) -> DataFrame:
    return noshow.balanced_sample(Tables(spark, folder).noshow_features, n, seed)


def clean_features(spark: SparkSession, folder: str) -> DataFrame:
    return _clean(spark, folder)


def profile_nulls(spark: SparkSession, folder: str) -> DataFrame:
    return noshow.profile_nulls(Tables(spark, folder).noshow_features)


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    return noshow.class_balance(_clean(spark, folder))


def crosstab_by_label(spark: SparkSession, folder: str) -> DataFrame:
    return noshow.crosstab_by_label(_clean(spark, folder))


def age_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return noshow.age_histogram(_clean(spark, folder))


def quartiles_by_label(spark: SparkSession, folder: str) -> DataFrame:
    return noshow.quartiles_by_label(_clean(spark, folder))


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    return noshow.top_categories(Tables(spark, folder).noshow_features)


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    return _split(spark, folder)


def encode_features(spark: SparkSession, folder: str) -> DataFrame:
    return noshow_model.encode_features(_split(spark, folder))


def _model_input(split_rows: DataFrame) -> DataFrame:
    return split_rows.drop("cod_actividad")


def train_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Logistic regression fitted on the training rows; test rows scored."""
    _, scored = noshow_model.train_and_score(_model_input(_split(spark, folder)),
                                             noshow_model.logistic_regression(1000))
    return scored.select(noshow.LABEL, "prob_desercion", "prediccion")


def fit_forest(spark: SparkSession, folder: str) -> tuple[str, DataFrame]:
    model, scored = noshow_model.train_and_score(_model_input(_split(spark, folder)),
                                                 noshow_model.random_forest(100, 42))
    path = f"{new_work_dir(spark, 'noshow_forest')}/model"
    noshow_model.save_model(model, path)
    return path, scored


def train_forest(spark: SparkSession, folder: str) -> DataFrame:
    """100-tree forest fitted on the training rows and saved with its encoding; test rows scored."""
    _, scored = fit_forest(spark, folder)
    return scored.select(noshow.LABEL, "prob_desercion", "prediccion")


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most important slots of the saved forest."""
    path, _ = fit_forest(spark, folder)
    return noshow_model.feature_importance(spark, noshow_model.load_model(path), 20)


def score_appointments(spark: SparkSession, folder: str, model_path: str,
                       threshold: float = 0.3) -> DataFrame:
    """Score every clean row with the forest that an earlier run saved, and write the scored rows.

    Nothing is trained here; :func:`fit_forest` returns the path of the forest it saves.
    """
    model = noshow_model.load_model(model_path)
    rows = _model_input(_clean(spark, folder))
    scored = noshow_model.score(model, rows, threshold)
    target = f"{new_work_dir(spark, 'noshow_scores')}/scores"
    scored.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select(*rows.columns, "prob_desercion", "prediccion")


def noshow_model_run(spark: SparkSession, folder: str, n: int = 200_000,
                     threshold: float = 0.3) -> DataFrame:
    """Sample, clean, split, fit both models, evaluate, save the forest, write predictions.

    Writes under one run folder: the forest with its encoding (``model``),
    the test predictions as Parquet and as CSV with a header, and a metrics
    table with the confusion counts, precision, recall, F1, accuracy and
    ROC area of both models at 0.5 and at ``threshold``.
    """
    sample = noshow.clean_features(noshow.balanced_sample(Tables(spark, folder).noshow_features,
                                                          n, 42))
    run = new_work_dir(spark, "noshow_run")
    split_rows = _model_input(noshow.stratified_split(sample, 0.2, 42))
    split_rows.write.mode("overwrite").parquet(f"{run}/split")
    split_rows = spark.read.parquet(f"{run}/split")
    _, logistic = noshow_model.train_and_score(split_rows, noshow_model.logistic_regression(1000))
    logistic.write.mode("overwrite").parquet(f"{run}/logistic_predictions")
    logistic = spark.read.parquet(f"{run}/logistic_predictions")
    forest_model, forest = noshow_model.train_and_score(split_rows,
                                                        noshow_model.random_forest(100, 42),
                                                        threshold)
    noshow_model.save_model(forest_model, f"{run}/model")
    forest.write.mode("overwrite").parquet(f"{run}/predictions")
    predictions = spark.read.parquet(f"{run}/predictions")
    out = predictions.select(*[c for c in predictions.columns if c not in (noshow.LABEL,
                                                                          "prob_desercion",
                                                                          "prediccion")],
                             F.col(noshow.LABEL).alias("real"), "prob_desercion", "prediccion")
    out.write.mode("overwrite").option("header", True).csv(f"{run}/predictions_csv")
    reports = []
    for name, scored in (("logistic", logistic), ("forest", predictions)):
        s = scored.select(F.col(noshow.LABEL).alias("label"), F.col("prob_desercion").alias("score"))
        reports.append(scoring.model_report(s, name, (0.5, threshold)))
    metrics = reports[0].unionByName(reports[1])
    metrics.write.mode("overwrite").parquet(f"{run}/metrics")
    return out


# Transfers and exports -------------------------------------------------------

def export_csv(spark: SparkSession, folder: str, header: bool = True) -> DataFrame:
    """Appointments written as one folder of CSV parts, read back as text."""
    from medlake.sources.sinks import export_csv as write_csv, read_csv_text
    appointments = Tables(spark, folder).appointments
    target = f"{new_work_dir(spark, 'export_csv')}/appointments"
    write_csv(appointments, target, header)
    return read_csv_text(spark, target, appointments.columns, header)


def export_tables(spark: SparkSession, folder: str, stamp: str = "20260105_100000") -> DataFrame:
    """Visits and admissions written whole under a folder carrying the run stamp."""
    from medlake.sources.sinks import export_tables as write_tables
    t = Tables(spark, folder)
    root = new_work_dir(spark, "export_tables")
    return write_tables(spark, {"data_ce": t.visits, "data_eme": t.admissions}, root, stamp)


def limit_page(spark: SparkSession, folder: str, n: int = 1000, k: int = 2000) -> DataFrame:
    """Rows ``k + 1`` to ``k + n`` of appointments in a total order over all columns."""
    from medlake.operators.ordering import limit_page as page
    appointments = Tables(spark, folder).appointments
    first = ["acto_med", "cod_oricentro"]
    order = first + [c for c in appointments.columns if c not in first]
    return page(appointments, order, n, k)


def copy_large_table(spark: SparkSession, folder: str, pieces: int = 8) -> DataFrame:
    """Appointments copied in ``pieces`` ranges of acto_med (more for a very large table), read back."""
    from medlake.sources.sinks import copy_in_ranges
    appointments = Tables(spark, folder).appointments
    target = f"{new_work_dir(spark, 'copy')}/appointments"
    copy_in_ranges(appointments, target, "acto_med", pieces)
    return spark.read.schema(appointments.schema).parquet(target)


def refresh_catalogues(spark: SparkSession, folder: str, as_text: bool = False) -> DataFrame:
    """Refresh the crosswalks and the staff catalogue in one run; the crosswalk read back."""
    from medlake.sources.sinks import refresh_catalogues as refresh
    t = Tables(spark, folder)
    root = new_work_dir(spark, "catalogues")
    names = ["crosswalk", "emergency_crosswalk", "staff"]
    sources = {name: (lambda name=name: getattr(t, name)) for name in names}
    targets = {name: f"{root}/{name}" for name in names}
    report = refresh(spark, sources, targets, as_text=as_text)
    report.write.mode("overwrite").parquet(f"{root}/_report")
    return spark.read.parquet(targets["crosswalk"])


# Patients ------------------------------------------------------------------

def patient_contacts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return patients.patient_contacts(t.visits, t.attentions)


def first_seen_dates(spark: SparkSession, folder: str) -> DataFrame:
    """First date per year and patient for visits, attended appointments and emergencies."""
    t = Tables(spark, folder)
    sources = patients.first_seen_sources(t.visits, t.appointments, t.attentions)
    return patients.first_seen(patients.dated_contacts(sources))


# Data quality and privacy ----------------------------------------------------

def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return quality.duplicate_keys({
        "staff": (t.staff, ["tipdocidenpercod", "perasisdocidennum"]),
        "crosswalk": (t.crosswalk, ["cod_actividad", "cod_subactividad", "cod_servicio"]),
        "emergency_crosswalk": (t.emergency_crosswalk,
                                ["cod_centro", "cod_topico", "cod_emergencia"]),
    })


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    R = quality.Relation
    return quality.orphan_keys([
        R("shifts_staff", t.shifts, ["tipdocidenpercod", "perasisdocidennum"],
          t.staff, ["tipdocidenpercod", "perasisdocidennum"]),
        R("visits_crosswalk", t.visits, ["cod_actividad", "cod_subactividad", "cod_servicio"],
          t.crosswalk, ["cod_actividad", "cod_subactividad", "cod_servicio"]),
        R("diagnoses_visits", t.diagnoses,
          ["atenamboricenasicod", "atenambcenasicod", "atenambnum", "periodo"],
          t.visits, ["cod_oricentro", "cod_centro", "acto_med", "periodo"]),
    ])


def visit_schema(visits: DataFrame) -> quality.DeclaredSchema:
    """The declared staging schema of visits: its columns plus the working-condition code."""
    rules = {
        "cod_oricentro": dict(not_null=True), "cod_centro": dict(not_null=True, max_length=3),
        "acto_med": dict(not_null=True), "fecha_atencion": dict(not_null=True),
        "doc_paciente": dict(not_null=True, max_length=8),
        "dni_medico": dict(not_null=True, max_length=8),
        "anio_edad": dict(value_range=(0, 120)),
    }
    cols = [quality.ColumnRule(f.name, f.dataType, **rules.get(f.name, {}))
            for f in visits.schema.fields]
    return quality.DeclaredSchema(cols + [quality.ColumnRule("cod_cond_trab", "string")])


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of the visits table against its declared schema; the aligned table is written."""
    visits = Tables(spark, folder).visits
    aligned, report = quality.conform(visits, visit_schema(visits))
    aligned.write.mode("overwrite").parquet(f"{new_work_dir(spark, 'conformed')}/visits")
    return report


def unmapped_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Outpatient activity keys and emergency unit keys that the crosswalks leave unmapped."""
    t = Tables(spark, folder)
    ce = (outpatient.crosswalk_visits(
              t.visits.where(F.col("cod_actividad") == C.ACTIVITY_CONSULTATION), t.crosswalk)
          .where(F.col("cod_variable").isNull())
          .select(F.lit("outpatient").alias("kind"), "cod_centro", "cod_actividad",
                  "cod_subactividad", "cod_servicio",
                  F.lit(None).cast("string").alias("cod_topico"),
                  F.lit(None).cast("string").alias("cod_emergencia")))
    att = emergency.emergency_attentions(t.attentions, t.admissions, t.movements,
                                         t.emergency_diagnoses, t.emergency_crosswalk)
    eme = (att.where(F.col("cod_estandar").isNull() & F.col("cod_topico").isNotNull())
              .select(F.lit("emergency").alias("kind"), "cod_centro",
                      *[F.lit(None).cast("string").alias(c)
                        for c in ("cod_actividad", "cod_subactividad", "cod_servicio")],
                      "cod_topico", "cod_emergencia"))
    return ce.unionByName(eme).distinct()


def pseudonymize_identifiers(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """Pseudonymise the identifiers of appointments, visits, attentions and shifts.

    The key comes from the argument or the session setting
    ``medlake.pseudonym.key``.  Every table is written pseudonymised under
    one run folder; the appointments are returned, read back.
    """
    key = key or spark.conf.get("medlake.pseudonym.key", None)
    if not key:
        raise ValueError("give a pseudonym key or set medlake.pseudonym.key")
    t = Tables(spark, folder)
    names = list(privacy.IDENTIFIER_COLUMNS)
    out = privacy.pseudonymize_tables({n: getattr(t, n) for n in names}, key)
    root = new_work_dir(spark, "pseudonymized")
    for name, df in out.items():
        df.write.mode("overwrite").parquet(f"{root}/{name}")
    return spark.read.parquet(f"{root}/appointments")


# Staging -------------------------------------------------------------------

def stage_appointments(spark: SparkSession, folder: str) -> DataFrame:
    """Appointments with their shift and patient details, loaded by appointment month."""
    t = Tables(spark, folder)
    fact = staging.stage_appointments(t.appointments, t.shifts, t.persons)
    target, log = _wh(spark, "staged_appointments")
    return warehouse.load_periods(spark, fact, target, "staged_appointments", log, RUN_TS)


def stage_noshow_appointments(spark: SparkSession, folder: str, basis: str = "request") -> DataFrame:
    """Appointments filed under their repaired request date (or creation date), by month."""
    fact = staging.stage_noshow_appointments(Tables(spark, folder).appointments, basis)
    target, log = _wh(spark, "noshow_appointments")
    return warehouse.load_periods(spark, fact, target, "noshow_appointments", log, RUN_TS)


def stage_visits(spark: SparkSession, folder: str, start: str | None = None,
                 end: str | None = None) -> DataFrame:
    """Physician visits staged month by month with appointment, shift, patient and age details.

    All visits, or those of the calendar months from ``start``'s to ``end``'s; a missing
    bound is open.
    """
    t = Tables(spark, folder)
    fact = staging.stage_visits(t.visits, t.appointments, t.shifts, t.persons)
    target, log = _wh(spark, "staged_visits")
    if start is not None:
        fact = fact.where(F.col("periodo") >= month_of(start))
    if end is not None:
        fact = fact.where(F.col("periodo") <= month_of(end))
    return warehouse.load_periods(spark, fact, target, "staged_visits", log, RUN_TS)


def stage_schedules(spark: SparkSession, folder: str, start: str | None = None,
                    end: str | None = None) -> DataFrame:
    """Staff shifts by shift date, of all dates or from ``start`` to before ``end``."""
    return staging.stage_schedules(Tables(spark, folder).shifts, start, end)


def stage_inpatient_diagnoses(spark: SparkSession, folder: str) -> DataFrame:
    """Primary diagnosis of each inpatient attention, by attention month."""
    t = Tables(spark, folder)
    return emergency.stage_inpatient_diagnoses(t.emergency_diagnoses, t.attentions)


def stage_emergency_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """Emergency diagnosis lines with attention date and admission attributes, by month."""
    t = Tables(spark, folder)
    fact = staging.stage_emergency_encounters(t.emergency_diagnoses, t.attentions, t.admissions)
    target, log = _wh(spark, "emergency_encounters")
    return warehouse.load_periods(spark, fact, target, "emergency_encounters", log, RUN_TS)


def widen_registrations(spark: SparkSession, folder: str) -> DataFrame:
    return staging.widen_registrations(Tables(spark, folder).staff)


def status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of the lookup of every shift professional in the staff registry."""
    t = Tables(spark, folder)
    return staging.status_counts(staging.registry_lookup(t.shifts, t.staff))


# Procedures, surgery and laboratory -------------------------------------------

def _by_month(spark: SparkSession, fact: DataFrame, name: str) -> DataFrame:
    target, log = _wh(spark, name)
    return warehouse.load_periods(spark, fact, target, name, log, RUN_TS)


def stage_outpatient_procedures(spark: SparkSession, folder: str) -> DataFrame:
    """Outpatient procedure lines with patient and shift, loaded by month."""
    t = Tables(spark, folder)
    fact = procedures.stage_outpatient_procedures(t.encounters, t.persons, t.appointments, t.shifts)
    return _by_month(spark, fact, "outpatient_procedures")


def stage_ward_procedures(spark: SparkSession, folder: str) -> DataFrame:
    """Emergency and inpatient procedures, loaded by month."""
    t = Tables(spark, folder)
    fact = procedures.stage_ward_procedures(t.encounters, t.persons, t.appointments, t.shifts)
    return _by_month(spark, fact, "ward_procedures")


def procedure_report(spark: SparkSession, folder: str, year: str | None = None) -> DataFrame:
    """Outpatient procedures with names and labels, of all years or one."""
    t = Tables(spark, folder)
    return procedures.procedure_report(t.encounters, t.persons, t.appointments, t.shifts, year)


def procedures_outside_theatre(spark: SparkSession, folder: str) -> DataFrame:
    """Audited procedures of all care settings that no theatre record confirms."""
    t = Tables(spark, folder)
    chain = t.encounters, t.persons, t.appointments, t.shifts
    return procedures.procedures_outside_theatre(
        procedures.stage_outpatient_procedures(*chain), procedures.stage_ward_procedures(*chain),
        surgery.stage_surgeries(t.surgery_requests, t.encounters, t.persons))


def stage_surgeries(spark: SparkSession, folder: str) -> DataFrame:
    """Operated procedures, loaded by month of the operation."""
    t = Tables(spark, folder)
    return _by_month(spark, surgery.stage_surgeries(t.surgery_requests, t.encounters, t.persons), "surgeries")


def stage_suspended_surgeries(spark: SparkSession, folder: str) -> DataFrame:
    """Suspended surgery requests, loaded by scheduled month."""
    t = Tables(spark, folder)
    fact = surgery.stage_suspended_surgeries(t.surgery_requests, t.encounters, t.persons)
    return _by_month(spark, fact, "suspended_surgeries")


def stage_surgery_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Surgery requests with all their plain columns, loaded by scheduled month."""
    return _by_month(spark, surgery.stage_surgery_requests(Tables(spark, folder).surgery_requests), "surgery_requests")


def theatre_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly operating-theatre indicators per facility."""
    return surgery.theatre_indicators(Tables(spark, folder).surgery_requests)


def stage_lab_results(spark: SparkSession, folder: str) -> DataFrame:
    """Exam lines of the preventive programme, loaded by month."""
    t = Tables(spark, folder)
    return _by_month(spark, laboratory.stage_lab_results(t.lab_results, t.encounters, t.persons), "lab_results")


# Indicators over several facts --------------------------------------------------

def emergency_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Emergency patients who come back within 72 hours of a discharge."""
    t = Tables(spark, folder)
    return find_returns(t.admissions, t.attentions)


def consultation_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered consultations per credited physician hour."""
    t = Tables(spark, folder)
    credited = hours.effective_hours(t.shifts, t.appointments, t.staff, t.crosswalk)
    return productivity.consultation_yield(credited, countable_visits(spark, folder))


def activity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly consultations, waits, credited hours and emergencies per facility, network and in all."""
    t = Tables(spark, folder)
    return productivity.activity_report(
        countable_visits(spark, folder), appts.appointment_waits(t.appointments, t.crosswalk),
        hours.effective_hours(t.shifts, t.appointments, t.staff, t.crosswalk),
        emergency.emergency_attentions(t.attentions, t.admissions, t.movements, t.emergency_diagnoses, t.emergency_crosswalk))


def attendance_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every appointment with the patient's attendance record before it was booked."""
    return patient_history.attendance_history(Tables(spark, folder).appointments)


def care_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Episodes of care over outpatient visits and emergency attentions."""
    t = Tables(spark, folder)
    return patient_history.care_episodes(t.visits, t.attentions)


def emergency_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Patients present in emergency care per facility and day."""
    return emergency_indicators.emergency_occupancy(Tables(spark, folder).admissions)


def morbidity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Leading diagnosis categories of each year in outpatient, emergency and inpatient care."""
    t = Tables(spark, folder)
    return morbidity.morbidity_profile(t.diagnoses, t.attentions, t.emergency_diagnoses)


def patient_index(spark: SparkSession, folder: str) -> DataFrame:
    """Person records brought together as patients."""
    return persons.patient_index(Tables(spark, folder).persons)


def daily_attention_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Emergency attentions per day and care unit, counted from a stream of the attention table."""
    t, root = Tables(spark, folder), new_work_dir(spark, "attention_days")
    counts = attention_days.daily_attention_counts(stream_table(spark, folder, "attentions"), t.movements)
    query = attention_days.write_attention_days(counts, f"{root}/days", f"{root}/checkpoint")
    query.awaitTermination()
    return attention_days.read_attention_days(spark, f"{root}/days")


# Text normalisation ----------------------------------------------------------

def scrub_text(spark: SparkSession, folder: str) -> DataFrame:
    """Crosswalk with every text column made loadable."""
    from medlake.functions.text import scrub_text as scrub
    xw = Tables(spark, folder).crosswalk
    return xw.select(*[scrub(f.name).alias(f.name) if f.dataType.typeName() == "string"
                       else F.col(f.name) for f in xw.schema.fields])


def clean_free_text(spark: SparkSession, folder: str, n: int = 4000) -> DataFrame:
    from medlake.functions.text import clean_free_text as clean
    xw = Tables(spark, folder).crosswalk
    return xw.select("cod_especialidad", clean("especialidad", n).alias("especialidad_clean"))


def pad_codes(spark: SparkSession, folder: str, width: int = 6) -> DataFrame:
    from medlake.functions.text import pad_code
    staff = Tables(spark, folder).staff
    return staff.select("tipdocidenpercod", "perasisdocidennum",
                        pad_code("perasisprocolcod", width).alias("perasisprocolcod"))
