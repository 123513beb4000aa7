"""Name handling for the salesperson dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def last_name(full_name: Column | str) -> Column:
    """Text after the last space (U+0020): NULL without a space, '' after a trailing one.

    No trimming, case folding or Unicode normalisation: 'A B C' gives 'C',
    'Solo' NULL, 'Trail ' '' and ' Lead' 'Lead'.
    """
    name = F.col(full_name) if isinstance(full_name, str) else full_name
    return F.when(F.instr(name, " ") > 0, F.substring_index(name, " ", -1))
