"""Code values of the source systems, kept in one place.

Codes are text and keep their leading zeros; never cast them.  Jobs take
these as default arguments so that a deployment can override them.
"""

#: Record state of an active row.
ACTIVE = "1"
#: Hospital areas: outpatient, emergency, inpatient.
AREA_OUTPATIENT, AREA_EMERGENCY, AREA_INPATIENT = "01", "02", "03"
#: Activity of a medical consultation.
ACTIVITY_CONSULTATION = "91"
#: Occupational group of physicians.
GROUP_PHYSICIAN = "01"
#: Appointment state of an attended appointment.
APPOINTMENT_ATTENDED = "4"
#: Schedule states: counted in full, and suspended (credited by attendance).
SCHEDULE_COUNTED, SCHEDULE_SUSPENDED = "2", "4"
#: Programme type whose shifts are matched with their appointments.
PROGRAMME_PHYSICIAN = "1"
#: Care origins of the main network.
MAIN_ORIGINS = ("1", "2", "3", "4", "5", "6", "7")
#: Sub-activity excluded from physician effective hours.
EXCLUDED_SUBACTIVITY = "092"
#: Diagnosis prefixes that record a no-show or an unfulfilled visit.
NOSHOW_PREFIXES = ("Z75.", "Z53.")
#: Standard variable of a medical consultation.
VARIABLE_CONSULTATION = "001"
#: Visit classes that count as delivered care.
COUNTABLE_CLASSES = (2, 4, 6)
#: Standard emergency unit of the observation room.
UNIT_OBSERVATION = "01"
#: Emergency diagnosis placeholder for "no code".
NO_CODE = "S/COD"
#: Missing request date, as stored by the appointment system.
SENTINEL_DATE = "0001-01-01"

#: Activities of non-physician visits and of dental visits.
NONMEDICAL_CARE = ("B1", "92", "93")
ACTIVITY_DENTAL = "96"

#: Non-physician effective-hours scope.
NONMEDICAL_SERVICES = ("E21", "E11")
NONMEDICAL_ACTIVITIES = ("B1", "91")
NONMEDICAL_SUBACTIVITIES = ("003", "004", "005", "074", "262")
#: Non-physician scheduled-hours programme line (service, activity, sub-activity).
NURSING_LINE = ("E21", "B1", "005")

#: Areas whose outpatient procedures are staged.
PROCEDURE_AREAS = ("01", "02", "03", "04", "05", "06")
#: Procedures whose theatre record is audited, and the activities that the audit covers.
LISTED = "1"
AUDITED_ACTIVITIES = ("96", "91")
#: Surgery: suspended request, order number of the first surgeon, void anaesthesia entry.
REQUEST_SUSPENDED, FIRST_SURGEON, ANAESTHESIA_VOID = "3", "1", "00"
#: Part of the sub-activity names of the preventive programme.
PREVENTIVE_PROGRAMME = "PREVENIR"

#: Sex, patient-type, pregnancy and infection labels.
SEX_LABELS = {"1": "M", "0": "F"}
PATIENT_TYPE_LABELS = {"1": "N", "2": "C", "3": "R"}
PREGNANCY_LABELS = {"0": "NO GESTANTE", "1": "GESTANTE"}
INFECTION_LABELS = {"0": "PACIENTE NO COVID", "1": "PACIENTE COVID"}
#: Insurer code shown as EPS.
INSURER_LABELS = {"2": "EPS"}

#: Life stages: label and inclusive age range.
LIFE_STAGES = (
    ("Niño", 0, 11),
    ("Adolescente", 12, 17),
    ("Joven", 18, 29),
    ("Adulto", 30, 59),
    ("Adulto mayor", 60, 200),
)

#: Visit classes and their labels.  Classes 1 to 5 carry the labels of the
#: warehouse's seeded class dimension; 0 and 6 were never seeded there, so
#: they get descriptive labels here.
VISIT_CLASSES = {
    0: "Sin diagnóstico",
    1: "Deserción",
    2: "Incluido",
    3: "Deserción/Repetido",
    4: "Incluido/Repetido",
    5: "Repetido",
    6: "Solo Z con secundarios",
}

#: Stay ranges of emergency observation stays.
STAY_RANGES = {"1": "Mayor 24h", "2": "Menor 24h"}

#: Standard emergency care units (code, label), as seeded in the warehouse.
STANDARD_UNITS = {
    "01": "Sala de observación",
    "02": "Sala de observación aislados",
    "03": "Sala de observación UCE",
    "04": "Shock trauma",
    "05": "Tópico de cardiología",
    "06": "Tópico de cirugía",
    "07": "Tópico de ginecología",
    "08": "Tópico de gineco-obstetricia",
    "09": "Tópico de medicina",
    "10": "Tópico de neurocirugía",
    "11": "Tópico de obstetricia",
    "12": "Tópico de pediatría",
    "13": "Tópico de psiquiatría",
    "14": "Tópico de traumatología",
    "15": "Triaje",
    "16": "Unidad de vigilancia intensiva (UVI)",
}

#: Emergency priorities: code, label, description and short label.
PRIORITIES = (
    ("0", "SIN PRIORIDAD", "CADAVER (SIN PRIORIDAD)", "S.P."),
    ("01", "PRIORIDAD I", "RIESGO VIDA/RESUCITA", "P.I"),
    ("02", "PRIORIDAD II", "EMERGENCIA", "P.II"),
    ("03", "PRIORIDAD III", "URGENCIA MAYOR", "P.III"),
    ("04", "PRIORIDAD IV", "URGENCIA MENOR", "P.IV"),
    ("05", "PRIORIDAD V", "CONSULTA", "P.V"),
)

#: Insured flag labels.
INSURED_LABELS = {"0": "No asegurado", "1": "Asegurado"}

#: Standard outpatient variables (code, label).
VARIABLES = {
    "001": "CONSULTA MEDICA",
    "002": "CONSULTA MEDICA_TELECONSULTAS",
    "003": "CONSULTA MEDICA_TELEMONITOREO",
    "004": "CONSULTA MEDICA_ATENCION INMEDIATA",
    "005": "CONSULTA MEDICA_APOYO DESCENTRALIZADO",
    "006": "CONSULTA MEDICA_TELEINTERCONSULTA",
    "009": "CONSULTA MEDICA_MEDICINA COMPLEMENTARIA",
    "017": "MEDICO DE CONTROL_CONSULTAS Y EVALUACIONES",
    "018": "MEDICO DE CONTROL_CITT",
    "021": "CONSULTA MEDICA_MEDICO DE PERSONAL",
    "022": "CONSULTA MEDICA_TELEMONITOREO_MEDICO DE PERSONAL",
    "023": "CONSULTA MEDICA_TELECONSULTA_SALUD OCUPACIONAL",
    "024": "CONSULTA MEDICA_TELEMONITOREO_SALUD OCUPACIONAL",
    "031": "CONSULTA MEDICA_SALUD OCUPACIONAL_CONSULTA EXTERNA",
    "032": "CONSULTA MEDICA_SALUD OCUPACIONAL_EXAMEN MEDICO",
    "033": "CONSULTA MEDICA_SALUD OCUPACIONAL",
    "034": "CONSULTA MEDICA_PREVENIR",
    "035": "CONSULTA MEDICA_PREVENIR_REVALUACION MEC",
}

#: Emergency care units whose diagnosed attentions count as a patient's first contact.
CONTACT_UNITS = ("04", "05", "06", "07", "08", "09", "10", "11", "12", "13", "14")
