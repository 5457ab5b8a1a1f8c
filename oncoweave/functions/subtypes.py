"""Two rule sets that classify a biopsy from its recoded ER, PR and HER2 statuses.

These are the study's reporting conventions, not a clinical standard. Null and unrecognized
statuses are treated as neither Positive nor Negative.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from oncoweave.functions.names import column
from oncoweave.functions.status import NEGATIVE, POSITIVE

# Tumor subtypes.
LUMINAL_A = "Luminal A"
LUMINAL_B = "Luminal B"
TRIPLE_NEGATIVE = "Triple Negative"
UNDETERMINED = "Undetermined"
# Receptor groups, in addition to Triple Negative.
HER2_GROUP = "HER2"
HR_POSITIVE = "HR Positive"


class Receptors:
    """Builds classification expressions from a biopsy's ER, PR and HER2 status columns."""

    def __init__(
        self,
        er: Column | str = "er",
        pr: Column | str = "pr",
        her2: Column | str = "her2",
    ):
        er = column(er)
        pr = column(pr)
        her2 = column(her2)
        self._hormone_positive = er.eqNullSafe(POSITIVE) | pr.eqNullSafe(POSITIVE)
        self._her2_positive = her2.eqNullSafe(POSITIVE)
        self._her2_negative = her2.eqNullSafe(NEGATIVE)
        self._all_negative = (
            er.eqNullSafe(NEGATIVE) & pr.eqNullSafe(NEGATIVE) & self._her2_negative
        )

    def known_subtype(self) -> Column:
        """Luminal A, Luminal B or Triple Negative; null where the statuses give none of them."""
        return (
            F.when(self._all_negative, TRIPLE_NEGATIVE)
            .when(self._hormone_positive & self._her2_negative, LUMINAL_A)
            .when(self._hormone_positive & self._her2_positive, LUMINAL_B)
        )

    def subtype(self) -> Column:
        """Return the known subtype, defaulting to Undetermined."""
        return self.known_subtype().otherwise(UNDETERMINED)

    def receptor_group(self) -> Column:
        """Return the receptor group, or null if no rule matches. Positive HER2 takes precedence."""
        return (
            F.when(self._her2_positive, HER2_GROUP)
            .when(self._hormone_positive, HR_POSITIVE)
            .when(self._all_negative, TRIPLE_NEGATIVE)
        )

    def lacks_information(self) -> Column:
        """Return whether the biopsy is neither hormone receptor positive nor triple negative."""
        return ~(self._hormone_positive | self._all_negative)
