"""Generic DataFrame -> DataFrame operators.

They take column names and rules as arguments and know nothing about
vehicles; the recipe in ``lotline.plans`` supplies the vehicle settings.
"""
