"""Column expressions shared by the operators; all are built-in Spark expressions."""

from tidewater.functions.money import cents, line_gross, line_net
from tidewater.functions.text import pretty_size, row_image, second_field

__all__ = ["cents", "line_gross", "line_net", "pretty_size", "row_image", "second_field"]
