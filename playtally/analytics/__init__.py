"""Reports on players, revenue, experiments, gameplay and teams.

The topic modules contain DataFrame transformations; `queries` runs them on a stored dataset.
"""
