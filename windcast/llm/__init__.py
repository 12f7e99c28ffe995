"""Cleaning, deduplicating and packing text corpora for language-model training."""

import sys

from windcast.session import ship_by_value

ship_by_value(sys.modules[__name__])
