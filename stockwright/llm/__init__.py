"""Text corpus preparation for language-model training: scans, deduplication, mixing and sharding.

Nothing else in the library depends on this subpackage.
"""

from stockwright.session import register_pickle_by_value

register_pickle_by_value(__name__)
