"""Lazy DataFrame-to-DataFrame operators over call records.

Every operator only builds a plan; none runs an action, so they compose with
``DataFrame.transform`` and Catalyst optimises the whole chain at once.
"""
