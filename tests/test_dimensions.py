"""Fixed code dimensions."""

from __future__ import annotations

from medlake.plans.dimensions import seed_dimensions


def test_seed_dimensions_keep_codes_as_text(spark):
    dims = seed_dimensions(spark)
    assert set(dims) == {"dim_clasificacion", "dim_variable", "dim_estandar", "dim_prioridad",
                         "dim_asegurado", "dim_estancia", "dim_grupo_etario"}
    assert dims["dim_clasificacion"].count() == 7
    units = {r["id_estandar"]: r["des_estandar"] for r in dims["dim_estandar"].collect()}
    assert units["01"] == "Sala de observación" and len(units) == 16
    prio = {r["cod_prioridad"] for r in dims["dim_prioridad"].collect()}
    assert prio == {"0", "01", "02", "03", "04", "05"}
    ages = {r["edad"]: r["grupo_etario"] for r in dims["dim_grupo_etario"].collect()}
    assert len(ages) == 201
    assert (ages["0"], ages["11"], ages["12"], ages["17"], ages["18"], ages["29"], ages["30"],
            ages["59"], ages["60"], ages["200"]) == (
        "Niño", "Niño", "Adolescente", "Adolescente", "Joven", "Joven", "Adulto", "Adulto",
        "Adulto mayor", "Adulto mayor")
