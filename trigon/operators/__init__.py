"""DataFrame-to-DataFrame operators over friendship graphs and their change feed."""
