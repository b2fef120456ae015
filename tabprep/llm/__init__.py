"""Operators for preparing language-model training data at scale.

Nothing else in the library imports this package.  Its Python code travels
with the tasks, so workers need only the third-party libraries.
"""

from tabprep.functions.shipping import ship_with_tasks

ship_with_tasks(__name__)
