"""Text renderings of flow values for the exported file formats."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from .numeric import col_of


@F.pandas_udf(StringType())
def float32_text(values: pd.Series) -> pd.Series:
    """Shortest decimal text that reads back as the same single-precision value; NaN and NULL give ''.

    Vectorised over an Arrow batch: NumPy renders float32 with the shortest
    round-trip digits.
    """
    arr = values.to_numpy(dtype=np.float32, na_value=np.nan)
    text = arr.astype(str)
    text[np.isnan(arr)] = ""
    return pd.Series(text, index=values.index)


def scaled5(x: Column) -> Column:
    """A double times 10**5, rounded half-to-even from its exact value.

    Its single-precision part and the rest have so few bits that both products
    are exact. Their sum is rounded, and corrected by what the rounding left over.
    """
    high = x.cast("float").cast("double")
    parts = high * F.lit(100000.0), (x - high) * F.lit(100000.0)
    n = F.rint(parts[0] + parts[1])
    left = (parts[0] - n) + parts[1]
    odd = F.abs(n % 2) == 1
    return n + F.when((left > 0.5) | ((left == 0.5) & odd), 1.0).when((left < -0.5) | ((left == -0.5) & odd), -1.0).otherwise(0.0)


def fixed5(c: Column | str, nan_text: str = "nan", single: bool = True) -> Column:
    """Flow with 5 decimals, rounded half-to-even from its exact value, by default in single precision."""
    x = col_of(c).cast("float").cast("double") if single else col_of(c).cast("double")
    scaled = scaled5(F.abs(x)).try_cast("decimal(38,0)")
    whole = F.floor(scaled / F.lit(100000))
    frac = scaled - whole * F.lit(100000)
    sign = F.when(x < 0, F.lit("-")).otherwise(F.lit(""))
    text = F.concat(sign, whole.cast("string"), F.lit("."), F.lpad(frac.cast("string"), 5, "0"))
    return F.when(x.isNull() | F.isnan(x), F.lit(nan_text)).otherwise(text)
