"""Storage layer: warehouse tables in the Spark catalog and scratch space in the cluster's shared folder."""
