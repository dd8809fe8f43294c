"""Rules about single values, as functions from columns to a column. All run in the JVM."""
