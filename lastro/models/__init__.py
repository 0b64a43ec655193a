"""Models trained on the Silver layer.

A model with a cutoff is trained only on sales dated before it. Later sales appear in the result as
held-out ground truth, alongside the prediction. Models are saved under the job's ``output``.
"""
