"""Text preprocessing for language model training: filtering, deduplication, redaction, search and token output.

Nothing else in the library depends on this package.
"""

from farmtally.execution import register_pickle_by_value

register_pickle_by_value(__name__)
