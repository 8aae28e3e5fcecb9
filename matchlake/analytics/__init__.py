"""Reports over stored events, match documents, manifests and the game catalogue.

Unless a report says otherwise, redelivered events are deduplicated, strings are compared exactly, null keys form
their own group, and NaN and infinite values are treated as missing.
"""
