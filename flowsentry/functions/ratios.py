"""The three ratio features derived from flow metrics."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Added to every divisor to avoid division by zero for flows with no packets, bytes or duration.
EPSILON = 1e-9


class Ratio(NamedTuple):
    """The sum of the ``dividend`` columns divided by the sum of the ``divisor`` columns."""

    dividend: tuple[str, ...]
    divisor: tuple[str, ...]

    @property
    def inputs(self) -> set[str]:
        """The names of the required input columns."""
        return {*self.dividend, *self.divisor}

    def column(self) -> Column:
        """Build the ratio expression; NaN if the divisor is zero after adding ``EPSILON``."""
        dividend = " + ".join(self.dividend)
        divisor = " + ".join([*self.divisor, f"{EPSILON}D"])
        return expr(f"if({divisor} = 0, double('nan'), ({dividend}) / ({divisor}))")


_PACKETS = ("total_fwd_packets", "total_backward_packets")
_BYTES = ("total_length_of_fwd_packets", "total_length_of_bwd_packets")

RATIOS = {
    "fwd_bwd_ratio": Ratio(("total_fwd_packets",), _PACKETS),
    "fwd_bytes_ratio": Ratio(("total_length_of_fwd_packets",), _BYTES),
    "pkt_rate": Ratio(_PACKETS, ("flow_duration",)),
}
