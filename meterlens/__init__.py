"""Spark jobs for household electricity-meter feeds.

``meterlens.plans.queries`` holds ready-made analyses over a folder of tables;
``meterlens.operators`` the DataFrame operators they are built from.
"""

__version__ = "0.1.0"
