"""Graph operators: label propagation, components, paths, cohesion and learning."""
