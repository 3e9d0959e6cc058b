"""What is known of a patient over time: attendance before a booking, and episodes of care.

A document number may stand for very many rows.  Rows are therefore reduced to the
patient's days first, and only those are put in order, so no task holds more of a
patient than a line per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medlake import codes as C
from medlake.functions.dates import parse_dmy

_CITA = ["cod_oricentro", "cod_centro", "acto_med"]


def attendance_history(appointments: DataFrame) -> DataFrame:
    """Every appointment with the patient's attendance before the day it was booked.

    Only the patient's other encounters count, each state of an encounter once per day.
    An appointment without a document or a booking day has no history.
    """
    attended = F.coalesce(F.col("cod_estado_cita") == C.APPOINTMENT_ATTENDED, F.lit(False))
    events = appointments.where("doc_paciente <> ''").select(
        F.col("doc_paciente").alias("doc"), F.struct(*_CITA).alias("cita"), F.col("fecha_cita").alias("dia"),
        "cod_estado_cita", attended.alias("asistida")).distinct()

    # A day that only one encounter has is no history to that encounter: ``other`` is the
    # latest earlier day with another one.
    came = F.when(F.col("asistida"), F.col("cita"))
    days = events.groupBy("doc", "dia").agg(
        F.count("*").alias("n"), F.sum(F.col("asistida").cast("int")).alias("came"), F.min("cita").alias("low"),
        F.max("cita").alias("high"), F.min(came).alias("came_low"), F.max(came).alias("came_high"))
    by_day = Window.partitionBy("doc").orderBy("dia")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    day = F.struct("dia", "low", "high", "came_low", "came_high")
    same = (F.col("low") == F.col("high")) & (F.col("before.low") == F.col("low")) & (F.col("before.high") == F.col("low"))
    days = (days.withColumn("before", F.lag(day).over(by_day))
            .withColumn("start", F.when(~F.coalesce(same, F.lit(False)), F.struct("before")))
            .select("doc", "dia", F.lit(1).alias("kind"), F.struct(
                F.sum("n").over(so_far).alias("n"), F.sum("came").over(so_far).alias("came"), day.alias("day"),
                F.last("start", True).over(so_far)["before"].alias("other")).alias("past")))
    booked = F.to_date("fecha_creacion")
    asked = (appointments.where("doc_paciente <> ''").select(F.col("doc_paciente").alias("doc"), booked.alias("dia"))
             .dropna().distinct().select("*", F.lit(0).alias("kind"), F.lit(None).cast(days.schema["past"].dataType).alias("past")))
    in_order = Window.partitionBy("doc").orderBy("dia", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = (days.unionByName(asked).withColumn("past", F.last("past", True).over(in_order)).where("kind = 0")
             .select(F.col("doc").alias("doc_paciente"), F.col("dia").alias("booked"), "past"))
    own = events.groupBy("doc", "cita").agg(F.collect_list(F.struct("dia", "asistida")).alias("own")).select(
        F.col("doc").alias("doc_paciente"), *[F.col(f"cita.{c}").alias(c) for c in _CITA], "own")

    rows = (appointments.select(*_CITA, "doc_paciente", "fecha_creacion", "fecha_cita", "cod_estado_cita", booked.alias("booked"))
            .join(known, ["doc_paciente", "booked"], "left").join(own, ["doc_paciente", *_CITA], "left"))
    cita = F.struct(*_CITA)
    own_before = F.coalesce(F.filter("own", lambda e: e["dia"] < F.col("booked")), F.array())

    def only_own(low: Column, high: Column) -> Column:
        return (low == cita) & (high == cita)

    rows = rows.withColumns({
        "citas_previas": F.coalesce("past.n", F.lit(0)) - F.size(own_before),
        "asistidas": F.coalesce("past.came", F.lit(0)) - F.size(F.filter(own_before, lambda e: e["asistida"])),
        "last": F.when(only_own(F.col("past.day.low"), F.col("past.day.high")), F.col("past.other")).otherwise(F.col("past.day"))})
    some = F.col("citas_previas") > 0
    others_came = F.col("last.came_low").isNotNull() & ~only_own(F.col("last.came_low"), F.col("last.came_high"))
    return rows.select(*_CITA, "doc_paciente", "fecha_creacion", "fecha_cita", "cod_estado_cita", "citas_previas", "asistidas",
                       F.when(some, F.col("asistidas") / F.col("citas_previas")).alias("tasa_asistencia"),
                       F.when(some, F.col("last.dia")).alias("ultima_cita"), F.when(some, others_came).alias("ultima_asistida"))


def care_episodes(visits: DataFrame, attentions: DataFrame, gap_days: int = 30) -> DataFrame:
    """Each patient's contacts joined into episodes while no gap exceeds ``gap_days``.

    Outpatient visits count as physician, non-physician or dental care by their
    activity.  Contacts without a document or a real date are left out.
    """
    activity = F.col("cod_actividad")
    ambit = F.when(activity.isin(*C.NONMEDICAL_CARE), "nm").when(activity == C.ACTIVITY_DENTAL, "od").otherwise("ce")
    contacts = visits.select("doc_paciente", F.col("fecha_atencion").alias("fecha"), F.struct("cod_oricentro", "cod_centro").alias("centro"),
                             ambit.alias("ambito")).unionByName(
        attentions.select("doc_paciente", parse_dmy("ateemefec").alias("fecha"), F.struct(
            F.col("ateemeoricenasicod").alias("cod_oricentro"), F.col("ateemecenasicod").alias("cod_centro")).alias("centro"),
            F.lit("eme").alias("ambito")))
    contacts = contacts.where("doc_paciente <> '' and fecha is not null").distinct()
    by_day = Window.partitionBy("doc_paciente").orderBy("fecha")
    starts = F.coalesce(F.date_diff("fecha", F.lag("fecha").over(by_day)) > gap_days, F.lit(True)).cast("int")
    numbered = contacts.withColumn("starts", starts).withColumn(
        "episodio", F.sum("starts").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"))
    return numbered.groupBy("doc_paciente", "episodio").agg(
        F.min("fecha").alias("inicio"), F.max("fecha").alias("fin"), F.size(F.collect_set("fecha")).cast("long").alias("dias"),
        F.size(F.collect_set("centro")).cast("long").alias("centros"),
        F.array_join(F.sort_array(F.collect_set("ambito")), ",").alias("ambitos"))
