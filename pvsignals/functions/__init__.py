"""Column-level functions: text normalisation and the recodes of both report systems."""

from . import kr_codes, text, us_codes

__all__ = ["kr_codes", "text", "us_codes"]
