FROM $funnel_paths
