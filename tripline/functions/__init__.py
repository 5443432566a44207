"""Column expressions shared by the operators.

* ``dates``: day keys and minute timestamps from month-first logbook texts;
* ``distance``: distance parsing and exact decimal statistics;
* ``labels``: the category and purpose labels the measures count;
* ``measures``: the aggregate columns of the daily trip summary.
"""
