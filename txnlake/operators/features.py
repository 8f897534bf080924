"""Model features of a transaction, as built-in column expressions.

The same expressions serve batch silver (typed ``dob``, with age) and
streaming silver (text ``dob``, no age), so training and scoring agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.functions import customer_age, haversine_km, parse_iso_date

NUMERIC_FEATURES = ["f_log_amt", "f_nonpositive", "f_hour", "f_night", "f_age",
                    "f_log_distance", "f_log_city_pop", "f_female"]
CATEGORY_COLUMN = "f_category"


def transaction_features(df: DataFrame) -> DataFrame:
    amt = F.nanvl(F.col("amt"), F.lit(0.0))
    dob = parse_iso_date(F.col("dob").cast("string"))
    age = customer_age("trans_date", dob)
    dist = haversine_km("lat", "long", "merch_lat", "merch_long")
    hour = F.col("trans_hour")
    return df.withColumns({
        "f_log_amt": F.log1p(F.greatest(F.coalesce(amt, F.lit(0.0)), F.lit(0.0))),
        "f_nonpositive": F.when(F.coalesce(amt, F.lit(0.0)) <= 0, 1.0).otherwise(0.0),
        "f_hour": F.coalesce(hour.cast("double"), F.lit(-1.0)),
        "f_night": F.when(hour.isin(22, 23, 0, 1, 2, 3), 1.0).otherwise(0.0),
        "f_age": F.coalesce(age.cast("double"), F.lit(-1.0)),
        "f_log_distance": F.coalesce(F.nanvl(F.log1p(dist), F.lit(-1.0)), F.lit(-1.0)),
        "f_log_city_pop": F.coalesce(F.log1p(F.col("city_pop").cast("double")), F.lit(-1.0)),
        "f_female": F.when(F.col("gender") == "F", 1.0).otherwise(0.0),
        CATEGORY_COLUMN: F.coalesce(F.col("category"), F.lit("(none)")),
    })
