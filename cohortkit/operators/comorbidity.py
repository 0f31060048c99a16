"""Charlson comorbidity index from billed diagnoses, in the coding of Quan et al. (2005)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Condition: its points, and what its codes start with in versions 9 and 10 (regular expressions).
CHARLSON = {
    "myocardial_infarction": (1, "410|412", "I21|I22|I252"),
    "heart_failure": (
        1, "39891|402[019]1|404[019][13]|425[4-9]|428", "I099|I110|I130|I132|I255|I420|I42[5-9]|I43|I50|P290",
    ),
    "peripheral_vascular_disease": (
        1, "0930|4373|440|441|443[1-9]|4471|5571|5579|V434", "I70|I71|I731|I738|I739|I771|I790|I792|K551|K558|K559|Z958|Z959",
    ),
    "cerebrovascular_disease": (1, "36234|43[0-8]", "G45|G46|H340|I6"),
    "dementia": (1, "290|2941|3312", "F0[0-3]|F051|G30|G311"),
    "chronic_pulmonary_disease": (
        1, "4168|4169|49|50[0-5]|5064|5081|5088", "I278|I279|J4[0-7]|J6[0-7]|J684|J701|J703",
    ),
    "rheumatic_disease": (1, "4465|710[0-4]|714[0-2]|7148|725", "M05|M06|M315|M3[2-4]|M351|M353|M360"),
    "peptic_ulcer": (1, "53[1-4]", "K2[5-8]"),
    "mild_liver_disease": (
        1, "070[23][23]|07044|07054|0706|0709|570|571|573[3489]|V427",
        "B18|K70[0-3]|K709|K71[3-5]|K717|K73|K74|K760|K76[2-4]|K768|K769|Z944",
    ),
    "diabetes": (1, "250[0-3]|2508|2509", "E1[0-4][01689]"),
    "diabetes_with_complications": (2, "250[4-7]", "E1[0-4][23457]"),
    "paralysis": (2, "3341|342|343|344[0-6]|3449", "G041|G114|G801|G802|G81|G82|G83[0-4]|G839"),
    "renal_disease": (
        2, "403[019]1|404[019][23]|582|583[0-7]|585|586|5880|V420|V451|V56",
        "I120|I131|N03[2-7]|N05[2-7]|N18|N19|N250|Z49[0-2]|Z940|Z992",
    ),
    "cancer": (
        2, "1[4-6]|17[0-2]|17[4-9]|18|19[0-4]|195[0-8]|20[0-8]|2386",
        "C[01]|C2[0-6]|C3[0-4]|C3[7-9]|C4[01]|C43|C4[5-9]|C5[0-8]|C6|C7[0-6]|C8[1-5]|C88|C9[0-7]",
    ),
    "severe_liver_disease": (3, "456[0-2]|572[2-8]", "I850|I859|I864|I982|K704|K711|K721|K729|K76[5-7]"),
    "metastatic_cancer": (6, "19[6-9]", "C7[7-9]|C80"),
    "aids": (6, "04[2-4]", "B2[0-2]|B24"),
}
# A condition isn't counted beside its severe form.
SEVERE_FORM = {
    "diabetes": "diabetes_with_complications", "mild_liver_disease": "severe_liver_disease", "cancer": "metastatic_cancer",
}


def charlson_index(admissions: DataFrame, diagnoses: DataFrame, admission_ages: DataFrame) -> DataFrame:
    """Per admission its Charlson conditions, their points, and the index adjusted by age.

    Age adds a point per decade from 50 on, four at most.  Admissions without a diagnosis
    have index 0; where the age is unknown, the adjusted index is NULL.  Codes are matched
    once each, not once per billed row.
    """
    codes = diagnoses.select("icd_code", "icd_version").distinct()
    found = F.array_compact(F.array(*[
        F.when(F.when(F.col("icd_version") == 9, F.col("icd_code").rlike(f"^({nine})"))
               .otherwise(F.col("icd_code").rlike(f"^({ten})")), F.lit(name))
        for name, (_, nine, ten) in CHARLSON.items()
    ]))
    conditions = codes.select("icd_code", "icd_version", F.explode(found).alias("condition"))
    per_admission = (
        diagnoses.select("hadm_id", "icd_code", "icd_version")
        .join(conditions, ["icd_code", "icd_version"])
        .groupBy("hadm_id").agg(F.array_sort(F.collect_set("condition")).alias("conditions"))
    )
    listed = F.coalesce("conditions", F.array().cast("array<string>"))
    points = sum(
        (F.when(F.array_contains("conditions", name) & ~F.array_contains("conditions", SEVERE_FORM.get(name, "-")), n).otherwise(0)
         for name, (n, _, _) in CHARLSON.items()),
        F.lit(0),
    )
    by_age = F.least(F.greatest(F.floor((F.col("age_admission") - 40) / 10), F.lit(0)), F.lit(4))
    return (
        admissions.select("subject_id", "hadm_id")
        .join(per_admission, "hadm_id", "left")
        .join(admission_ages.select("hadm_id", "age_admission"), "hadm_id", "left")
        .withColumn("conditions", listed)
        .withColumn("charlson_index", points.cast("int"))
        .select(
            "subject_id", "hadm_id", "conditions", "charlson_index", "age_admission",
            F.when(F.col("age_admission").isNotNull(), F.col("charlson_index") + by_age).cast("int").alias("age_adjusted_index"),
        )
    )
