"""Models trained on earlier editions to predict later ones.

There is one parameter per team and stadium, too many for a single in-memory vector. Models are
therefore stored as tables, fitted with aggregations and applied with joins.
"""
